"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

PLAYS = "user_id string, count bigint, track_id string"
WEIGHTED_PLAYS = "user_id string, count double, track_id string"
ENCODED_PLAYS = "user_num_id bigint, track_num_id bigint, count bigint"
WEIGHTED_ENCODED_PLAYS = "user_num_id bigint, track_num_id bigint, count double"
USERS = "user_id string"
TRUTH_LISTS = "user_num_id bigint, label array<bigint>"
USER_FACTORS = "id bigint, features array<float>, user_id string"
TRACK_FACTORS = "id bigint, features array<float>, track_id string"
RANKED_LISTS = "user_id string, ranker string, recommendations array<struct<track_id:string,rating:float>>"
LISTENS = "listen_id bigint, user_id string, track_id string, played_at timestamp, received_at timestamp"
TRACK_METADATA = "track_id string, artist_id bigint, release_year int"
TRACK_TAGS = "track_id string, tag string, weight int"
TRACK_AUDIO = "track_id string, descriptors array<float>"
TUNING_TRIALS = (
    "run_id bigint, trial int, count_variant string, model_rank int, reg_param double, alpha double, "
    "max_iter int, logged_map double, wall_seconds double"
)

# Maps each numeric type to the narrower types that may be widened to it.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def is_encoded(plays_df: DataFrame) -> bool:
    """Return whether a plays table uses encoded numeric ids instead of raw ids."""
    return "user_num_id" in plays_df.columns and "user_id" not in plays_df.columns


def _is_compatible_type(expected: DataType, actual: DataType) -> bool:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _is_compatible_type(expected.elementType, actual.elementType)
    expected_name = expected.simpleString()
    actual_name = actual.simpleString()
    return actual_name == expected_name or actual_name in _NARROWER_TYPES.get(
        expected_name, ()
    )


def conform_to_schema(
    df: DataFrame, schema: str, table_name: str = "the table"
) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, widening numeric types as needed.

    Raises a ``SchemaError`` that lists every missing or incompatible column.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {
        field.name: field.dataType for field in StructType.fromDDL(schema)
    }
    errors = []
    for column, dtype in expected_types.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif not _is_compatible_type(dtype, actual_types[column]):
            errors.append(
                f"column {column} is {actual_types[column].simpleString()}, not {dtype.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype.simpleString()})"
            for column, dtype in expected_types.items()
        )
    )
