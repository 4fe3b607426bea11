"""Tests for the intermediate data that live scoring materialises."""

from unittest.mock import patch

import pytest

from roadpulse import workspace
from roadpulse.operators.motion_features import FEATURES
from roadpulse.sources.schemas import TELEMETRY_SCHEMA
from roadpulse.streaming.detection import run_behaviour_scoring
from roadpulse.streaming.replay import Replay
from tests.builders import calm_motion, frame, make_trip


@pytest.mark.slow
def test_windows_are_scored_before_micro_batch_is_materialised(
    spark, behaviour_model_path, tmp_path
):
    replay = Replay.in_arrival_order(
        frame(spark, make_trip(calm_motion(30)), TELEMETRY_SCHEMA)
    )
    with patch.object(workspace, "written", wraps=workspace.written) as write_spy:
        assert (
            run_behaviour_scoring(
                spark, replay, behaviour_model_path, str(tmp_path)
            ).count()
            == 11
        )
    written_columns = {
        name for call in write_spy.call_args_list for name in call.args[0].columns
    }
    assert "predicted" in written_columns and written_columns & set(FEATURES) == {
        "acc_mag_mean",
        "jerk_std",
    }
