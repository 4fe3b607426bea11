"""Plain SQL version of the impact delta-v query, which needs no random sampling."""

IMPACT_DELTA_V = """
SELECT accident_id,
    CASE WHEN isfinite(delta_v) AND delta_v > 0 THEN delta_v ELSE least(peak_acc * k, 100) END AS dvest,
    1.2 * dvest AS dvtotal, dvest AS impactsp, max_acc_y * k AS dvlat, -max_acc_x * k AS dvlong,
    abs(dvlat) AS abs_dvlat, abs(dvlong) AS abs_dvlong, sqrt(dvlat * dvlat + dvlong * dvlong) AS dv_component_mag,
    CASE WHEN isfinite(energy) AND energy > 0 THEN energy ELSE 0.75 * pow(dvest / 3.6, 2) END AS energy,
    CASE WHEN dvlong < -10 THEN 12 WHEN dvlat > 10 THEN 3 WHEN dvlat < -10 THEN 9 ELSE 6 END::DOUBLE AS pdof1
FROM (SELECT DISTINCT accident_id, impact.*, 9.81 * (impact.duration_samples / 20) * 3.6 AS k FROM accidents)
WHERE isfinite(peak_acc) AND isfinite(peak_gyro) AND isfinite(k) AND isfinite(max_acc_x) AND isfinite(max_acc_y)"""
