"""Read a folder of raw race CSV files that may have different headers or be malformed.

The files are scanned once as text lines, so a large file is split across tasks like any other input. A
single aggregation over the lines builds the manifest, which records each file's status and column indices.
Joining the lines to the manifest resolves their fields by name.
"""

from codecs import BOM_UTF8
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.functions.csv_lines import count_fields, ends_inside_quotes, split_fields
from lapwright.functions.fields import (
    NULL_MARKERS,
    is_one_of,
    parse_boolean,
    parse_field,
    parse_text,
)
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_running_total
from lapwright.schemas import CSV_HEADERS, MASTER_LAPS, RAW_LAPS
from lapwright.session import apply_defaults, run_concurrently
from lapwright.sources.named_files import list_folder, read_lines
from lapwright.sources.paths import qualify_path, require_path_exists
from lapwright.sources.scratch import stage, stage_lookup
from lapwright.sources.task_sizes import tune_partitions_for

UNREADABLE = "unreadable"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
ADMITTED = "admitted"

SUFFIX = ".csv"
# Recursive lookup disables partition discovery; files in subfolders are filtered out without being read.
SCAN_OPTIONS = {
    "pathGlobFilter": f"*{SUFFIX}",
    "recursiveFileLookup": True,
    "lineSep": "\n",
}
_BYTES_PER_TASK = 32 * 2**20
_FILES_PER_TASK = 1000


@dataclass(frozen=True)
class RaceFiles:
    """Raw race files, with one ``manifest`` row per file and their unparsed records in ``lines``."""

    manifest: DataFrame
    lines: DataFrame
    typed: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RaceFiles":
        """Read the ``.csv`` files in a folder, ignoring subfolders."""
        apply_defaults(spark)
        require_path_exists(spark, folder, "folder of race files")
        listing, scan = run_concurrently(
            spark,
            lambda: stage(list_race_files(spark, folder)),
            lambda: spark.read.options(**SCAN_OPTIONS).text(folder),
        )
        unscanned_count = F.count_if(~F.col("is_scanned") & (F.col("file_size") > 0))
        file_count, total_bytes, unscanned_count = listing.select(
            F.count("*"), F.sum("file_size"), unscanned_count
        ).first()
        # Coalesce by input size so that thousands of small files are compacted into a few staged ones.
        target_partitions = (
            total_bytes or 0
        ) // _BYTES_PER_TASK + file_count // _FILES_PER_TASK
        lines = with_line_position(extract_scanned_lines(scan, folder))
        lines = lines.coalesce(
            max(2 * spark.sparkContext.defaultParallelism, target_partitions)
        )
        unscanned_files = listing.filter("NOT is_scanned")
        if unscanned_count:
            lines = lines.unionByName(read_unscanned_lines(unscanned_files, folder))
        return cls.from_lines(lines, unscanned_files.select("file_name"))

    @classmethod
    def from_lines(cls, lines: DataFrame, file_names: DataFrame) -> "RaceFiles":
        """Validate complete files from their numbered lines. ``file_names`` adds the files that have no lines."""
        lines = tune_partitions_for(stage(lines))
        manifest = stage_lookup(_build_manifest(lines, file_names))
        multiline_files = manifest.filter("may_span_lines").select("file_name")
        if not multiline_files.isEmpty():
            multiline_files = stage_lookup(multiline_files)
            merged_records = stage(
                _merge_multiline_records(
                    lines.join(multiline_files, "file_name", "semi")
                )
            )
            lines = lines.join(multiline_files, "file_name", "anti").unionByName(
                merged_records
            )
            single_line_manifest = manifest.filter("may_span_lines IS NOT TRUE")
            manifest = stage_lookup(
                single_line_manifest.unionByName(
                    _build_manifest(merged_records, multiline_files)
                )
            )
        return cls(manifest, lines)

    def parsed(self) -> "RaceFiles":
        """Return these files with their records parsed and staged in ``typed``, for jobs that read them repeatedly."""
        if self.typed is not None:
            return self
        return replace(self, typed=stage(self._records(ADMITTED, MISSING_COLUMNS)))

    def admission(self) -> DataFrame:
        """Return each file's ``status``, data row count and missing standard headers."""
        missing_headers = F.array_join("missing_headers", ",").alias("missing_headers")
        return self.manifest.select("file_name", "status", "data_rows", missing_headers)

    def rejected(self) -> DataFrame:
        """Return the admission rows of the files that can't be cleaned."""
        return self.admission().filter(F.col("status") != ADMITTED)

    def laps(self) -> DataFrame:
        """Return the typed records of the admitted files, with their file name."""
        return self._records(ADMITTED).select("file_name", *RAW_LAPS.names)

    def laps_to_clean(self) -> DataFrame:
        """Return the admitted records with their initial validity flags, and ``other_fields`` for deduplication."""
        is_valid = F.when(F.col("has_valid_lap"), parse_boolean("valid_lap")).otherwise(
            True
        )
        return self._records(ADMITTED).select(
            "file_name",
            *RAW_LAPS.names,
            is_valid.alias("valid_lap"),
            F.coalesce(parse_text("exclusion_reason"), F.lit("")).alias(
                "exclusion_reason"
            ),
            "other_fields",
        )

    def laps_to_merge(self) -> DataFrame:
        """Return the records of all readable files in the master schema, with nulls for missing columns.

        ``extra_fields`` maps each non-standard header to its raw value, omitting nulls. If a header is duplicated,
        the first occurrence is used.
        """
        known_headers = tuple(CSV_HEADERS[name] for name in MASTER_LAPS.names)
        is_extra_sql = f"array_position(other_headers, entry.header) = at + 1 AND NOT {is_one_of('entry.header', known_headers)}"
        entries_sql = "zip_with(other_headers, other_fields, (header, text) -> struct(header AS header, text AS text))"
        extras_sql = f"filter({entries_sql}, (entry, at) -> entry.text IS NOT NULL AND {is_extra_sql})"
        return self._records(ADMITTED, MISSING_COLUMNS).select(
            *RAW_LAPS.names,
            parse_boolean("valid_lap").alias("valid_lap"),
            parse_text("exclusion_reason").alias("exclusion_reason"),
            F.map_from_entries(F.sort_array(F.expr(extras_sql))).alias("extra_fields"),
        )

    def laps_to_validate(self) -> DataFrame:
        """Return the records of all readable files, with their additional fields as strings."""
        text_columns = [
            parse_text(name).alias(f"{name}_text")
            for name in ("valid_lap", "exclusion_reason")
        ]
        return self._records(ADMITTED, MISSING_COLUMNS).select(
            "file_name",
            *RAW_LAPS.names,
            *text_columns,
            "other_fields",
            "rainfall_is_junk",
        )

    def _records(self, *statuses: str) -> DataFrame:
        """Return the data records of files with the given statuses. Only the standard columns are typed."""
        status_filter = F.col("status").isin(*statuses)
        if self.typed is not None:
            return self.typed.filter(status_filter)
        layouts = self.manifest.filter(status_filter).select(
            "file_name",
            "status",
            "header_position",
            "places",
            "other_places",
            "other_headers",
        )
        split_records = (
            salted_join(
                _normalise_lines(self.lines), layouts, ["file_name"], ["position"]
            )
            .filter("position != header_position")
            .withColumn("fields", split_fields(F.col("record")))
        )
        is_null_marker_sql = is_one_of("get(fields, place)", NULL_MARKERS)
        raw_df = split_records.selectExpr(
            "file_name",
            "status",
            *(f"get(fields, places.{name}) AS {name}" for name in MASTER_LAPS.names),
            f"transform(other_places, place -> IF({is_null_marker_sql}, NULL, get(fields, place))) AS other_fields",
            "other_headers",
            "places.valid_lap >= 0 AS has_valid_lap",
        )
        is_invalid_rainfall = (
            parse_text("rainfall").isNotNull() & parse_boolean("rainfall").isNull()
        )
        return raw_df.withColumns(
            {
                "rainfall_is_junk": is_invalid_rainfall,
                **{f.name: parse_field(f) for f in RAW_LAPS},
            }
        )


def list_race_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each race file in a folder with its ``file_name``, ``file_size`` and whether it ``is_scanned`` by Spark."""
    return list_folder(spark, folder, SUFFIX)


def extract_scanned_lines(scan: DataFrame, folder: str) -> DataFrame:
    """Return the lines of top-level files in a batch or streaming text scan, with their file name and split offset."""
    root = qualify_path(scan.sparkSession, folder).rstrip("/")
    depth = len([part for part in root.split("/") if part]) + 1
    # These predicates depend only on path and size, so Spark prunes whole files instead of filtering lines.
    top_level_lines = scan.filter(
        f"regexp_count(_metadata.file_path, '[^/]+') = {depth}"
    )
    return top_level_lines.filter(
        f"NOT contains(_metadata.file_name, ':') AND _metadata.file_size > {len(BOM_UTF8)}"
    ).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` sort key that preserves line order within a file. Apply it directly after the scan."""
    position = F.struct("split_start", F.monotonically_increasing_id().alias("line_id"))
    return lines.select("file_name", position.alias("position"), "line")


def read_unscanned_lines(listing: DataFrame, folder: str) -> DataFrame:
    """Read the numbered lines of listed files that Spark's file scans skip."""
    return read_lines(listing, folder).selectExpr(
        "file_name", "struct(split_start, line_id) AS position", "line"
    )


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Strip trailing carriage returns. Empty lines get a null ``position`` and ``record``."""
    return lines.selectExpr(
        "file_name",
        r"IF(line IN ('', '\r'), NULL, position) AS position",
        r"IF(line IN ('', '\r'), NULL, IF(endswith(line, '\r'), left(line, length(line) - 1), line)) AS record",
    )


def _build_manifest(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Build one manifest row per file.

    ``places`` holds the field index of each known column, or -1 if absent, and ``other_places`` the remaining indices.
    """
    record = F.col("record")
    file_stats = (
        _normalise_lines(lines)
        .unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.min("position").alias("header_position"),
            F.min_by(record, "position").alias("first_record"),
            (F.count(record) - 1).alias("data_rows"),
            F.max(count_fields(record)).alias("most_fields"),
            F.min(F.when(ends_inside_quotes(record), F.col("position"))).alias(
                "first_open_quote"
            ),
            F.max(F.when(record.contains('"'), F.col("position"))).alias("last_quote"),
            F.bool_and(F.is_valid_utf8(record)).alias("is_utf8"),
        )
        .withColumn("header", split_fields(F.col("first_record")))
        .withColumn("problem", _unreadable_reason())
    )
    standard_headers = F.lit([CSV_HEADERS[name] for name in RAW_LAPS.names])
    index_exprs = [
        f"int(array_position(header, '{CSV_HEADERS[name]}')) - 1"
        for name in MASTER_LAPS.names
    ]
    is_readable = F.col("problem").isNull()
    return file_stats.select(
        "file_name",
        "problem",
        F.when(is_readable, F.col("data_rows")).alias("data_rows"),
        F.when(is_readable, F.array_except(standard_headers, "header")).alias(
            "missing_headers"
        ),
        "header_position",
        F.struct(
            *(
                F.expr(f"{index} AS {name}")
                for index, name in zip(index_exprs, MASTER_LAPS.names)
            )
        ).alias("places"),
        F.expr(
            f"array_except(transform(header, (h, i) -> i), array({', '.join(index_exprs)})) AS other_places"
        ),
        F.expr(
            f"filter(header, (h, i) -> i NOT IN ({', '.join(index_exprs)})) AS other_headers"
        ),
        F.expr("first_open_quote < last_quote AS may_span_lines"),
    ).withColumn("status", _file_status())


def _unreadable_reason() -> Column:
    return F.expr("""CASE
            WHEN header IS NULL THEN 'it has no header'
            WHEN NOT is_utf8 THEN 'it is not UTF-8 text'
            WHEN first_open_quote IS NOT NULL THEN 'a quote is never closed'
            WHEN most_fields > size(header) THEN 'a record has more fields than the header'
        END""")


def _file_status() -> Column:
    # A file can be cleaned without its Year column.
    missing_required = F.array_remove("missing_headers", CSV_HEADERS["race_year"])
    return (
        F.when(F.col("problem").isNotNull(), UNREADABLE)
        .when(F.col("data_rows") == 0, EMPTY)
        .when(F.size(missing_required) > 0, MISSING_COLUMNS)
        .otherwise(ADMITTED)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of records whose quoted fields contain line breaks, without a sequential pass over the file.

    A line resets the quote state (``settles``) if it ends in the same state whether it starts inside or outside
    quotes. Any other line preserves or toggles the state, so the state is a parity since the last reset. This
    reduces finding record boundaries to three running totals.
    """

    def with_running_count(df: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
        return with_running_total(
            stage(df), keys, ["position"], F.col(flag_col).cast("int")
        )

    line = F.col("line")
    opens_quote = ends_inside_quotes(line)
    flagged_lines = lines.withColumns(
        {
            "opens": opens_quote,
            "settles": opens_quote == ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    segments = with_running_count(flagged_lines, ["file_name"], "settles").selectExpr(
        *lines.columns, "opens", "before + int(settles) AS stretch"
    )
    boundaries = with_running_count(
        segments, ["file_name", "stretch"], "opens"
    ).selectExpr(*lines.columns, "(before + int(opens)) % 2 = 0 AS ends_record")
    # An unterminated quote extends to the end of the file, so replace those lines with a single quote character.
    return (
        with_running_count(boundaries, ["file_name"], "ends_record")
        .groupBy("file_name", "before")
        .agg(
            F.min("position").alias("position"),
            F.expr(
                "sort_array(collect_list(struct(position, line)) FILTER (WHERE before < total)) AS parts"
            ),
        )
        .selectExpr(
            "file_name",
            "position",
            "IF(size(parts) = 0, '\"', array_join(parts.line, '\n')) AS line",
        )
    )
