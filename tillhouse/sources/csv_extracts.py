"""A strict, splittable reader for CSV extracts whose quoted fields may contain newlines.

Spark's multi-line CSV reader uses one task per file and tolerates invalid quoting. This module
reads files as plain lines, which are splittable. A line starts inside a quoted field if and only if
an odd number of quotes precede it in its file, which can be computed with a running sum.

Most lines look like a complete, well-formed record. The running sum only has to confirm that they
are neither a header nor inside quotes, so their text is never shuffled. Only the remaining lines,
the *fragments*, are grouped into records.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_blockwise_running_sums
from tillhouse.runtime import filesystem
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.schema.staging import STAGING

LINES_PER_BLOCK = 250_000

_PARTITION_PREFIX = "file_name="

# Marker and metadata files that writers and file systems create alongside the data.
_MARKER = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.DS_Store"
)

# A field either has no quotes or is fully quoted, with inner quotes escaped by doubling.
_QUOTED = r'(?>"[^"]*")++'
_FIELD = rf'(?>{_QUOTED}|[^",]*)'
_WHOLLY_QUOTED_FIELD = rf"(?<![^,]){_QUOTED}(?![^,])"

# A complete, well-formed record on a single line.
_PLAIN_RECORD = rf"\A(?:{_FIELD},){{{len(STAGING.columns) - 1}}}{_FIELD}\z"

# Characters that Spark's CSV parser treats as end of input, a byte order mark and a line ending.
_PARSER_MARKERS = ("\0", "\ufeff", "\uffff")

_LINE_KEY = ("file_name", "position")
_RECORD_KEY = ("file_name", "record")


@dataclass(frozen=True)
class ExtractFolder:
    """A folder of UTF-8 CSV files, each identified by its relative path.

    A file may also use Spark's partitioned output layout: a top-level folder `file_name=<name>`
    of sequentially numbered part files, split at line boundaries.

    Attributes:
        path: The folder's location.
        crlf: Whether to accept CRLF as a record terminator, so that Windows and Unix files can be
            mixed. Any other carriage return is always treated as data.
    """

    path: str
    crlf: bool = True

    def hidden_files(self, spark: SparkSession) -> list[str]:
        """List paths that Spark skips for a leading `_` or `.`, excluding markers and checksums."""
        hidden_paths, glob_prefix = [], ""
        while any(filesystem.glob_paths(spark, self.path, f"{glob_prefix}*")):
            hidden_paths += filesystem.glob_paths(
                spark, self.path, f"{glob_prefix}[_.]*"
            )
            glob_prefix += "[!_.]*/"
        candidates = (path for path in hidden_paths if not path.endswith(".crc"))
        return [
            path
            for path in candidates
            if not _MARKER.fullmatch(path.rpartition("/")[2])
        ]

    def splits(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the lines of all files, tagging each with its input split (`block`).

        `clipped` marks lines stripped of a trailing carriage return that may be part of a CRLF.
        """
        lines = reader.text(self.path, lineSep="\n", recursiveFileLookup=True)
        root = filesystem.qualify_path(lines.sparkSession, self.path)
        path = F.substr(
            _decode_file_name(F.col("_metadata.file_path")), F.lit(len(root) + 2)
        )
        partition_value = F.substr(
            F.substring_index(path, "/", 1), F.lit(len(_PARTITION_PREFIX) + 1)
        )
        name = F.when(
            path.startswith(_PARTITION_PREFIX), _decode_file_name(partition_value)
        ).otherwise(path)
        # Prefix the name with its length so that part 10 sorts after part 9.
        block = F.concat(
            F.lpad(F.length("_metadata.file_name"), 4, "0"),
            "_metadata.file_name",
            F.lpad("_metadata.file_block_start", 19, "0"),
        )
        strip_cr = F.lit(self.crlf) & F.col("value").endswith("\r")
        line = F.col("value")
        stripped = F.substr(
            line.cast("binary"), F.lit(1), F.octet_length(line) - 1
        ).cast("string")
        projected = lines.select(
            name, block, F.when(strip_cr, stripped).otherwise(line), strip_cr
        )
        return projected.toDF("file_name", "block", "line_text", "clipped")


@dataclass(frozen=True)
class ValidatedExtracts:
    """The validated records of a set of files. Each file's first record is skipped as its header.

    Attributes:
        whole_lines: `file_name` and `record_text` of the well-formed single-line records.
        fragments: `file_name`, `record`, `line_no` and `line_text` of all other lines.
        verdicts: The validation result for each `file_name` and `record` among the fragments:
            `first_line`, `problem` (`quoting`, `field_count`, `encoding` or null) and, if the
            quoting is valid, `field_count`.
    """

    whole_lines: DataFrame
    fragments: DataFrame
    verdicts: DataFrame

    @classmethod
    def from_splits(cls, splits: DataFrame) -> ValidatedExtracts:
        """Validate the lines from `ExtractFolder.splits`.

        They are materialized first, because two scans may split the files differently.
        """
        positioned = splits.withColumn("position", F.monotonically_increasing_id())
        lines = materialize(_flag_irregular_lines(positioned), "lines")
        return cls._judge(
            lines, *_materialize_irregular_lines(lines, line_no="ordinal")
        )

    @classmethod
    def from_numbered_lines(
        cls, numbered_lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> ValidatedExtracts:
        """Validate rows of `file_name`, `line_no` and `line_text`. Line numbers may have gaps."""
        block = f"line_no DIV {lines_per_block} AS block"
        positioned = numbered_lines.selectExpr(
            "*", block, "line_no AS position", "false AS clipped"
        )
        lines = _flag_irregular_lines(positioned)
        line_metadata = materialize(lines.drop("line_no", "line_text"), "outline")
        return cls._judge(
            lines, *_materialize_irregular_lines(line_metadata, line_no="position")
        )

    def well_formed_records(self) -> DataFrame:
        """Return `file_name` and `record_text` of every well-formed record."""
        multi_line = _assemble_records(self._lines_where("problem IS NULL"))
        return self.whole_lines.unionByName(
            multi_line.select("file_name", "record_text")
        )

    def malformed_lines(self) -> DataFrame:
        """Return the lines of malformed records, each with its record's validation result.

        A stray quote can turn a whole file into one record. Separate lines avoid an oversized row.
        """
        return self._lines_where("problem IS NOT NULL")

    def malformed_records(self) -> DataFrame:
        """Return each malformed record's validation result with its `record_text`."""
        return _assemble_records(self.malformed_lines())

    def _lines_where(self, condition: str) -> DataFrame:
        return lookup_join(self.fragments, self.verdicts.filter(condition)).drop(
            "record"
        )

    @classmethod
    def _judge(
        cls, lines: DataFrame, irregular_lines: DataFrame, any_inside_quotes: bool
    ) -> ValidatedExtracts:
        """Separate single-line records from fragments, and validate the fragments.

        A false positive matches the record pattern but is a header or lies inside a quoted field.
        """
        whole_lines = lines.filter("fragment IS NULL")
        fragments = irregular_lines.filter("fragment IS NOT NULL")
        false_positives = irregular_lines.filter("fragment IS NULL").drop("fragment")
        false_positives = materialize(false_positives, "lookalikes")
        if any_inside_quotes:
            line_texts = whole_lines.selectExpr(*_LINE_KEY, "line_text AS fragment")
            inside_quotes = false_positives.filter("starts_quoted").join(
                line_texts, list(_LINE_KEY)
            )
            fragments = materialize(fragments.unionByName(inside_quotes), "fragments")
        whole_lines = whole_lines.join(false_positives, list(_LINE_KEY), "left_anti")
        restore_cr_expr = (
            r"if(clipped AND ends_quoted, fragment || '\r', fragment) AS line_text"
        )
        return cls(
            whole_lines.selectExpr("file_name", "line_text AS record_text"),
            fragments.selectExpr(*_RECORD_KEY, "line_no", restore_cr_expr),
            materialize(_validate_fragments(fragments), "verdicts"),
        )


def parse_staging_rows(records: DataFrame) -> DataFrame:
    """Parse well-formed records into `file_name` and the staging columns, preserving their text.

    An unquoted empty field becomes null and a quoted one an empty string. Rare records containing a
    parser marker character fall back to a regex, which is exact but half as fast.
    """
    text = F.col("record_text")
    has_marker = reduce(or_, map(text.contains, _PARSER_MARKERS))
    # Spark also reads `nullValue` as null, so set it to a string that matches no field.
    parsed = F.from_csv(text, STAGING.schema, {"escape": '"', "nullValue": uuid4().hex})
    row = F.when(has_marker, _parse_record_with_regex(text)).otherwise(parsed)
    return records.select("file_name", row.alias("row")).select("file_name", "row.*")


def _parse_record_with_regex(record: Column) -> Column:
    def to_struct(values: Column) -> Column:
        return F.struct(
            *(values[index].alias(name) for index, name in enumerate(STAGING.columns))
        )

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    # Binding the values to a lambda argument evaluates them once instead of once per column.
    return F.transform(F.array(F.transform(fields, _unquote_field)), to_struct)[0]


def _unquote_field(field: Column) -> Column:
    between_quotes = F.substr(field, F.lit(2), F.length(field) - 2)
    unquoted = F.replace(between_quotes, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _flag_irregular_lines(lines: DataFrame) -> DataFrame:
    """Copy each line's text to `fragment`, unless it looks like a valid single-line record."""
    text = F.col("line_text")
    is_plain = text.rlike(_PLAIN_RECORD) & F.is_valid_utf8(text)
    return lines.withColumn("fragment", F.when(~is_plain, text))


def _materialize_irregular_lines(
    flagged_lines: DataFrame, line_no: str
) -> tuple[DataFrame, bool]:
    """Track quote state per file and materialize the lines that are not plain data records.

    A line with an odd number of quotes toggles the quote state. Lines from an opening toggle to its
    closing toggle share a positive `record` id; every other line gets its own negative id.
    Also returns whether any line inside quotes looked like a valid single-line record.
    """
    toggles = F.coalesce(_count_occurrences('"', "fragment") % 2, F.lit(0))
    with_running_sums = with_blockwise_running_sums(
        flagged_lines.select(
            *_LINE_KEY, "block", "fragment", "clipped", toggles.alias("toggles")
        ),
        block="block",
        position="position",
        sums={"ordinal": F.lit(1), "toggles_so_far": "toggles"},
        partition_by=["file_name"],
    )
    with_quote_state = with_running_sums.selectExpr(
        *_LINE_KEY,
        f"{line_no} AS line_no",
        "fragment",
        "clipped",
        "ordinal = 1 AS opens_file",
        "(toggles_so_far - toggles) % 2 = 1 AS starts_quoted",
        "toggles_so_far % 2 = 1 AS ends_quoted",
        "if(starts_quoted OR ends_quoted, (toggles_so_far + 1) DIV 2, -ordinal) AS record",
    )
    irregular_lines, metrics = materialize_with_metrics(
        with_quote_state.filter("fragment IS NOT NULL OR starts_quoted OR opens_file"),
        "exceptions",
        F.count_if(F.isnull("fragment") & F.col("starts_quoted")).alias("lookalikes"),
    )
    return irregular_lines, metrics["lookalikes"] > 0


def _validate_fragments(fragments: DataFrame) -> DataFrame:
    """Validate each line with open quotes balanced at its boundaries, then aggregate per record.

    After removing correctly quoted fields, any quote left is invalid and any comma is a delimiter.
    """
    opening, closing = (
        F.when(F.col(flag), '"') for flag in ("starts_quoted", "ends_quoted")
    )
    balanced = F.concat_ws("", opening, "fragment", closing)
    has_quoting_error = F.col("stray_quote") | F.col("never_closed")
    field_count = F.col("fields")
    problem = (
        F.when(has_quoting_error, "quoting")
        .when(field_count != len(STAGING.columns), "field_count")
        .when(~F.col("is_utf8"), "encoding")
    )
    return (
        fragments.withColumn(
            "blanked", F.regexp_replace(balanced, _WHOLLY_QUOTED_FIELD, "")
        )
        .groupBy(*_RECORD_KEY)
        .agg(
            F.bool_or("opens_file").alias("is_header"),
            F.min("line_no").alias("first_line"),
            F.bool_or(F.col("blanked").contains('"')).alias("stray_quote"),
            F.bool_and("ends_quoted").alias("never_closed"),
            F.bool_and(F.is_valid_utf8("fragment")).alias("is_utf8"),
            (F.sum(_count_occurrences(",", "blanked")) + 1).alias("fields"),
        )
        .filter("NOT is_header")
        .select(
            *_RECORD_KEY,
            "first_line",
            problem.alias("problem"),
            F.when(~has_quoting_error, field_count.cast("int")).alias("field_count"),
        )
    )


def _assemble_records(validated_lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    return validated_lines.groupBy(
        "file_name", "first_line", "problem", "field_count"
    ).agg(F.array_join(sorted_lines, "\n").alias("record_text"))


def _decode_file_name(name: Column) -> Column:
    """URL-decode a file name, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _count_occurrences(character: str, column: str) -> Column:
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(character)))
