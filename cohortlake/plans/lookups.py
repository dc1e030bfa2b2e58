"""Lookup dimensions split out of the stacked id mapping.

The landed mapping stacks three id lists in one table, divided by header
lines: admission types (no header), then discharge dispositions, then
admission sources. Each dimension is ``(<name>_id int, description string)``,
unique on id, keeping the description of the id's earliest line.

Line rules, applied after stripping white space (tabs too) from both cells:

* a line whose id and description are both NULL, empty, ``None`` or ``<NA>``
  is a separator and is skipped;
* a line with id ``discharge_disposition_id`` or ``admission_source_id`` and
  description exactly ``description`` opens that section; nothing else switches
  sections (a stray ``admission_type_id`` header does not switch back);
* any other line whose id is not all ASCII digits is skipped;
* descriptions ``None`` and ``<NA>`` become NULL; an empty one stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import text
from cohortlake.operators.dedupe import keep_first
from cohortlake.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from cohortlake.operators.sections import (
    DEFAULT_BLOCK_SIZE,
    drop_blank_rows,
    header_marker,
    parse_lookup_rows,
    split_sections,
    tag_sections,
)

ADMISSION_TYPE = "admission_type"
DISCHARGE_DISPOSITION = "discharge_disposition"
ADMISSION_SOURCE = "admission_source"
SECTIONS = (ADMISSION_TYPE, DISCHARGE_DISPOSITION, ADMISSION_SOURCE)

# Header ids that open a section, and the section each opens.
SECTION_HEADERS = {
    "discharge_disposition_id": DISCHARGE_DISPOSITION,
    "admission_source_id": ADMISSION_SOURCE,
}
HEADER_LABEL = "description"

# Output table name and key column of each dimension.
DIMENSIONS = {
    ADMISSION_TYPE: ("admission_type_mapping", "admission_type_id"),
    DISCHARGE_DISPOSITION: ("discharge_disposition_mapping", "discharge_disposition_id"),
    ADMISSION_SOURCE: ("admission_source_mapping", "admission_source_id"),
}


def dimensions_fit_broadcast(stacked: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether every dimension is small enough to broadcast.

    A dimension has at most one row per line of the stacked lookup, so a
    bound on the lookup's line count bounds every dimension; checking the
    landed lookup is cheaper than building a dimension twice.
    """
    return fits_broadcast(stacked, max_rows)


def section_lines(stacked: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every usable lookup line with its section: ordinal, section, id (int), description.

    One row per line with an all-digit id, before keeping the first per id.
    The result does not depend on how the input is partitioned.
    """
    raw_id = text.strip_all_space("admission_type_id")
    desc = text.strip_all_space("description")
    lines = drop_blank_rows(
        stacked.select(F.col("ordinal"), raw_id.alias("raw_id"), desc.alias("desc")),
        ["raw_id", "desc"],
        text.LOOKUP_NULL_TOKENS,
    )
    marker = header_marker(F.col("raw_id"), F.col("desc"), SECTION_HEADERS, HEADER_LABEL)
    tagged = tag_sections(lines, "ordinal", marker, ADMISSION_TYPE, block_size=block_size)
    parsed = parse_lookup_rows(tagged, "raw_id", "desc", ("None", "<NA>"))
    return parsed.select("ordinal", "section", "id", "description")


def dimension_entries(stacked: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per (section, id): the id's earliest line in its section."""
    lines = section_lines(stacked, block_size)
    return keep_first(lines, ["section", "id"], ["ordinal"])


def dimensions(stacked: DataFrame) -> dict[str, DataFrame]:
    """All three dimensions from one tagging pass, keyed by section."""
    entries = dimension_entries(stacked)
    spec = {s: (DIMENSIONS[s][1], "description") for s in SECTIONS}
    return split_sections(entries, "section", spec)


def dimension(stacked: DataFrame, section: str) -> DataFrame:
    return dimensions(stacked)[section]


def admission_type_mapping(stacked: DataFrame) -> DataFrame:
    return dimension(stacked, ADMISSION_TYPE)


def discharge_disposition_mapping(stacked: DataFrame) -> DataFrame:
    return dimension(stacked, DISCHARGE_DISPOSITION)


def admission_source_mapping(stacked: DataFrame) -> DataFrame:
    return dimension(stacked, ADMISSION_SOURCE)


def mapping_key_check(stacked: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL ids of each dimension; the two must be equal."""
    entries = dimension_entries(stacked)
    names = F.create_map(*[x for s in SECTIONS for x in (F.lit(s), F.lit(DIMENSIONS[s][0]))])
    counts = entries.groupBy("section").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )
    every = entries.sparkSession.createDataFrame([(s,) for s in SECTIONS], "section string")
    return (
        every.join(counts, "section", "left")
        .select(
            names[F.col("section")].alias("table_name"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        )
    )


# Check SQL (DuckDB dialect, over a view ``ids_mapping``) stating the same
# results with one ordered window over the whole lookup; tests compare them.

SECTION_LINES_SQL = r"""
WITH l AS (
  SELECT ordinal,
         regexp_replace(admission_type_id, '^\s+|\s+$', '', 'g') AS raw_id,
         regexp_replace(description, '^\s+|\s+$', '', 'g') AS descr
  FROM ids_mapping
), u AS (
  SELECT * FROM l
  WHERE NOT (coalesce(raw_id IN ('', 'None', '<NA>'), true) AND coalesce(descr IN ('', 'None', '<NA>'), true))
), t AS (
  SELECT *, coalesce(last_value(
      CASE WHEN raw_id = 'discharge_disposition_id' AND descr = 'description' THEN 'discharge_disposition'
           WHEN raw_id = 'admission_source_id' AND descr = 'description' THEN 'admission_source' END IGNORE NULLS)
      OVER (ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'admission_type') AS section
  FROM u
)
SELECT ordinal, section, TRY_CAST(raw_id AS INTEGER) AS id,
       CASE WHEN descr IN ('None', '<NA>') THEN NULL ELSE descr END AS description
FROM t WHERE regexp_full_match(raw_id, '[0-9]+') AND TRY_CAST(raw_id AS INTEGER) IS NOT NULL
"""


def dimension_sql(section: str) -> str:
    key = DIMENSIONS[section][1]
    return f"""
SELECT id AS {key}, description FROM ({SECTION_LINES_SQL}) WHERE section = '{section}'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ordinal) = 1
"""


ADMISSION_TYPE_MAPPING_SQL = dimension_sql(ADMISSION_TYPE)
DISCHARGE_DISPOSITION_MAPPING_SQL = dimension_sql(DISCHARGE_DISPOSITION)
ADMISSION_SOURCE_MAPPING_SQL = dimension_sql(ADMISSION_SOURCE)

MAPPING_KEY_CHECK_SQL = f"""
SELECT 'admission_type_mapping' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT admission_type_id) AS BIGINT) AS distinct_ids FROM ({ADMISSION_TYPE_MAPPING_SQL})
UNION ALL
SELECT 'discharge_disposition_mapping', CAST(count(*) AS BIGINT), CAST(count(DISTINCT discharge_disposition_id) AS BIGINT)
FROM ({DISCHARGE_DISPOSITION_MAPPING_SQL})
UNION ALL
SELECT 'admission_source_mapping', CAST(count(*) AS BIGINT), CAST(count(DISTINCT admission_source_id) AS BIGINT)
FROM ({ADMISSION_SOURCE_MAPPING_SQL})
"""
