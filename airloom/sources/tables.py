"""The study's source tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airloom.domain import WEATHER_MEASURES
from airloom.sources.delimited import COMMA, Dialect, read_delimited
from airloom.sources.files import Location

FORMATS = ("parquet", "csv", "json")

# Default maximum number of files per streaming micro-batch.
FILES_PER_BATCH = 256

# Tables with multi-line free-text fields. Large text files of all other tables can be split across tasks.
_MULTI_LINE_TABLES = ("electricity_use", "name_crosswalk")

WEATHER_FIELDS = ", ".join(f"{measure} double" for measure in WEATHER_MEASURES)
_WEATHER_ARRAYS = ", ".join(f"{measure}: array<double>" for measure in WEATHER_MEASURES)

SCHEMAS = {
    "air_readings": (
        "reading_id bigint, date_text string, ninsee string, no2 double, o3 double, pm10 double, "
        "received_at timestamp"
    ),
    "weather_daily": f"insee string, date_utc timestamp, latitude double, longitude double, {WEATHER_FIELDS}",
    "weather_responses": (
        "response_id bigint, batch_id bigint, insee string, fetched_at timestamp, latitude double, "
        "longitude double, error_text string, "
        f"daily struct<time_start: bigint, time_end: bigint, interval_s: bigint, {_WEATHER_ARRAYS}>"
    ),
    "land_zones": (
        "objectid bigint, insee string, nomcom string, numdep string, lcz string, st_areasha double, "
        "area_m2 double, hre double, are_m2 double, bur double, ror double, bsr double, war double, "
        "ver double, vhr double"
    ),
    "electricity_use": (
        "code_commune string, operateur string, code_grand_secteur string, code_branche string, "
        "nb_sites bigint, conso_totale_mwh double, remarque string"
    ),
    "road_lengths": (
        "ninsee string, autoroute string, departementale string, nationale string, autres_routes string, "
        "total_general string"
    ),
    "airport_distances": "ninsee string, nearest_airport string, distance_km double",
    "sheet_rows": "file_id bigint, line_no bigint, sheet string, cells array<string>",
    "name_crosswalk": "raw_name string, clean_name string",
    "commune_shapes": "insee string, nomcom string, polygons array<array<array<struct<lon: double, lat: double>>>>",
    "split_lists": "commune string, side string",
    "forecast_log": "run_name string, ninsee string, obs_date date, actual double, predicted double",
}


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class SourceFiles:
    """A file or directory that holds one source table in ``parquet``, ``csv`` or ``json`` format."""

    location: Location
    table: str
    file_format: str
    multi_line: bool = False

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        data_dir: str,
        table: str,
        formats: Sequence[str] = FORMATS,
    ) -> SourceFiles | None:
        """Find ``<table>.<format>`` in ``data_dir``, trying each format in order. Return None if there is no match."""
        root = Location(spark, str(data_dir))
        multi_line = table in _MULTI_LINE_TABLES
        candidates = (
            cls(root / f"{table}.{fmt}", table, fmt, multi_line) for fmt in formats
        )
        return next((source for source in candidates if source.location.exists()), None)

    @property
    def dialect(self) -> Dialect:
        """The table's CSV dialect. Only the pollution feed uses ``NA`` for null; elsewhere it could be a valid name."""
        null_token = COMMA.null_token if self.table == "air_readings" else r"\N"
        return replace(COMMA, null_token=null_token, multi_line=self.multi_line)

    def read(self) -> DataFrame:
        """Read the table with its declared schema, which avoids a Spark job for schema inference."""
        spark = self.location.spark
        schema = SCHEMAS[self.table]
        if self.file_format == "csv":
            return read_delimited(spark, self.location.uri, schema, self.dialect)
        return (
            spark.read.schema(schema).format(self.file_format).load(self.location.uri)
        )

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the directory as a stream of its existing files and any that arrive later."""
        reader = self.location.spark.readStream.schema(SCHEMAS[self.table]).format(
            self.file_format
        )
        if self.file_format == "csv":
            reader = reader.options(**self.dialect.options)
        # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        ).load(self.location.uri)

    def column_types(self) -> dict[str, str]:
        """Map each column in the files to its type. Text formats store no types, so the declared ones are used."""
        raw_df = (
            self.location.spark.read.options(header=True)
            .format(self.file_format)
            .load(self.location.uri)
        )
        typed_df = raw_df if self.file_format == "parquet" else self.read()
        return {
            name: dtype for name, dtype in typed_df.dtypes if name in raw_df.columns
        }


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source = SourceFiles.find(spark, data_dir, name)
    if source is None:
        raise SourceError(f"{name} is absent from {data_dir}")
    return source.read()


def check_sources(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate source schemas, raising one error that lists every missing table, missing column and type mismatch."""
    errors = []
    for name in table_names:
        source = SourceFiles.find(spark, data_dir, name)
        if source is None:
            errors.append(f"{name} is absent")
            continue
        actual_types = source.column_types()
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            if actual_types.get(field.name) != expected_type:
                errors.append(
                    f"{name}.{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
                )
    if errors:
        raise SourceError("; ".join(errors))
