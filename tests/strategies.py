"""Low thresholds that let a few hundred rows exercise the large-data code paths."""

from playfactor.runtime import limits

LARGE_DATA_SETTINGS = {
    limits.VECTOR_BYTES.name: 3_000,
    limits.BROADCAST_BYTES.name: 0,
    limits.HOT_KEY_ROWS.name: 20,
    limits.SMALL_INPUT_ROWS.name: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
