"""Round-trip tests for the record codec used by stateful operators."""

import pandas as pd

from roadpulse.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, make_schema
from roadpulse.streaming.packing import BLOCK_BYTES, RecordCodec
from tests.builders import INF, frame
from tests.compare import collect_records


def test_codec_round_trips_nulls_strings_and_large_ids_in_bounded_blocks(spark):
    schema = make_schema(ts=LONG, count=INT, value=DOUBLE, mode=TEXT, flag=BOOLEAN)
    choices = {
        "count": [7, None],
        "value": [0.1, None, -INF],
        "mode": ["SLOW", None, "", "é"],
        "flag": [True, False],
    }
    rows = [
        {"ts": 2**62 + i}
        | {name: values[i % len(values)] for name, values in choices.items()}
        for i in range(500)
    ]
    codec = RecordCodec(schema)
    encoded = codec.packed(frame(spark, rows, schema)).toArrow().to_pandas()
    blocks = pd.concat(codec.blocks([codec.columns([encoded[:7], encoded[7:]])]))
    assert len(blocks) > 1 and max(map(len, blocks.iloc[:, 0])) <= BLOCK_BYTES
    assert (
        collect_records(
            codec.unpacked(frame(spark, blocks.to_dict("records"), codec.block_schema)),
            "ts",
        )
        == rows
    )
