"""Data-quality checks and approximate summaries of the crime tables.

None of these change a table: repeated rows are legitimate separate
incidents and are only reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import PADDED_DAY_PATTERN, parse_day_text
from blotter.operators.dimensions import broadcast_small, with_description
from blotter.schema import BOROUGHS, CRIME, UNKNOWN_ID


def crime_date_quality(crimes: DataFrame) -> DataFrame:
    """``raw_date, parsed_date, n_rows`` for each date text not in standard padded form.

    Rows are counted per distinct text first (a partial aggregate), and the
    parse runs on the distinct texts only.
    """
    per_text = crimes.groupBy(F.col("date").alias("raw_date")).agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = parse_day_text(F.col("raw_date"))
    standard = F.col("raw_date").rlike(PADDED_DAY_PATTERN) & F.try_to_date("raw_date", "MM/dd/yyyy").isNotNull()
    return (per_text.where(~F.coalesce(standard, F.lit(False)))
            .select("raw_date", parsed.alias("parsed_date"), "n_rows"))


CRIME_DATE_QUALITY_SQL = """
SELECT date AS raw_date,
  CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_cast(concat(split_part(trim(date), '/', 3), '-', lpad(split_part(trim(date), '/', 1), 2, '0'), '-',
                            lpad(split_part(trim(date), '/', 2), 2, '0')) AS DATE) END AS parsed_date,
  count(*) AS n_rows
FROM crime
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_cast(concat(split_part(date, '/', 3), '-', split_part(date, '/', 1), '-', split_part(date, '/', 2)) AS DATE) IS NOT NULL, false)
GROUP BY date
"""


def nonstandard_boroughs(crimes: DataFrame) -> DataFrame:
    """``borough, canonical, n_rows`` for borough values that are not a standard name."""
    per_value = crimes.groupBy("borough").agg(F.count(F.lit(1)).alias("n_rows"))
    cleaned = F.upper(F.trim("borough"))
    canonical = F.when(cleaned.isin(*BOROUGHS), cleaned)
    return (per_value.where(F.col("borough").isNull() | ~F.col("borough").isin(*BOROUGHS))
            .select("borough", canonical.alias("canonical"), "n_rows"))


NONSTANDARD_BOROUGHS_SQL = """
SELECT borough,
  CASE WHEN upper(trim(borough)) IN ('BROOKLYN', 'MANHATTAN', 'BRONX', 'QUEENS', 'STATEN ISLAND')
       THEN upper(trim(borough)) END AS canonical,
  count(*) AS n_rows
FROM crime
WHERE borough IS NULL OR borough NOT IN ('BROOKLYN', 'MANHATTAN', 'BRONX', 'QUEENS', 'STATEN ISLAND')
GROUP BY borough
"""


def dangling_crime_keys(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``key_column, key_value, reason, n_rows`` for fact keys with no dimension row.

    The crimes are counted once by both keys, so the joins see a few thousand
    rows, not the fact table.
    """
    keys = {"crime_description_id": descriptions, "jurisdiction_id": jurisdictions}
    pairs = crimes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    counts = (pairs.select(F.inline(F.array(*(
                  F.struct(F.lit(column).alias("key_column"), F.col(column).alias("key_value"), "n") for column in keys))))
              .groupBy("key_column", "key_value").agg(F.sum("n").alias("n_rows")))
    for column, dim in keys.items():
        ids = broadcast_small(dim.select(F.lit(column).alias("key_column"), F.col("id").alias("key_value")))
        counts = counts.join(ids, ["key_column", "key_value"], "left_anti")
    return counts.select("key_column", "key_value",
                         F.when(F.col("key_value") == UNKNOWN_ID, "unknown").otherwise("missing").alias("reason"), "n_rows")


DANGLING_CRIME_KEYS_SQL = """
SELECT 'crime_description_id' AS key_column, crime_description_id AS key_value,
  CASE WHEN crime_description_id = -1 THEN 'unknown' ELSE 'missing' END AS reason, count(*) AS n_rows
FROM crime WHERE crime_description_id NOT IN (SELECT id FROM crime_description) GROUP BY crime_description_id
UNION ALL
SELECT 'jurisdiction_id', jurisdiction_id, CASE WHEN jurisdiction_id = -1 THEN 'unknown' ELSE 'missing' END, count(*)
FROM crime WHERE jurisdiction_id NOT IN (SELECT id FROM jurisdiction) GROUP BY jurisdiction_id
"""


def duplicate_dimension_labels(descriptions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``dimension, label, specificity, ids, kept_id`` for labels held by several ids."""
    desc = (descriptions.groupBy(F.col("description").alias("label"), F.col("desc_specificity").alias("specificity"))
            .agg(F.sort_array(F.collect_list("id")).alias("ids"))
            .select(F.lit("crime_description").alias("dimension"), "label", "specificity", "ids"))
    juris = (jurisdictions.groupBy(F.col("name").alias("label"))
             .agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select(F.lit("jurisdiction").alias("dimension"), "label",
                     F.lit(None).cast("string").alias("specificity"), "ids"))
    both = desc.unionByName(juris)
    return both.where(F.size("ids") >= 2).withColumn("kept_id", F.col("ids")[0])


DUPLICATE_DIMENSION_LABELS_SQL = """
SELECT 'crime_description' AS dimension, description AS label, desc_specificity AS specificity,
  list_sort(list(id)) AS ids, min(id) AS kept_id
FROM crime_description GROUP BY description, desc_specificity HAVING count(*) >= 2
UNION ALL
SELECT 'jurisdiction', name, NULL, list_sort(list(id)), min(id)
FROM jurisdiction GROUP BY name HAVING count(*) >= 2
"""


def repeated_crime_rows(crimes: DataFrame) -> DataFrame:
    """The six crime columns and ``n`` for rows stored two or more times.

    Grouping treats NULL as equal to NULL.  Partial aggregation collapses
    repeats inside each task, so even a row repeated very often costs one
    entry per task before the shuffle.
    """
    cols = [f.name for f in CRIME.fields]
    return (crimes.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


REPEATED_CRIME_ROWS_SQL = """
SELECT date, borough, coord_x, coord_y, crime_description_id, jurisdiction_id, count(*) AS n
FROM crime GROUP BY ALL HAVING count(*) >= 2
"""


def approx_distinct_locations(crimes: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """``borough, n_locations``: distinct (coord_x, coord_y) pairs per borough.

    By default the count is exact, in two aggregation steps: distinct
    (borough, x, y) triples (deduplicated inside each task before the
    shuffle, so the shuffle is bounded by the number of distinct locations,
    not rows), then a count per borough.  Locations are bounded by the map,
    so this stays cheap as rows grow, and its error is zero.  With
    ``relative_sd`` set, a HyperLogLog++ sketch of that relative error is
    used instead: fixed memory per borough and task, no shuffle of locations.
    """
    rows = crimes.where(F.col("borough").isNotNull() & F.col("coord_x").isNotNull()
                        & F.col("coord_y").isNotNull())
    if relative_sd is None:
        return (rows.select("borough", "coord_x", "coord_y").distinct()
                .groupBy("borough").agg(F.count(F.lit(1)).alias("n_locations")))
    location = F.col("coord_x").cast("long") * F.lit(1 << 32) + F.col("coord_y").cast("long")
    return rows.groupBy("borough").agg(
        F.approx_count_distinct(location, relative_sd).cast("long").alias("n_locations"))


def approx_top_crimes(crimes: DataFrame, descriptions: DataFrame, share: float = 0.01) -> DataFrame:
    """``description, desc_specificity, n``: label pairs making up at least ``share`` of labelled crimes.

    The number of label pairs is bounded by the description dimension, so the
    counts are exact: a partial count per task, then one small shuffle.  An
    exact count satisfies any error bound a sketch would.
    """
    counts = (with_description(crimes, descriptions)
              .groupBy("description", "desc_specificity").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total).where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("description", "desc_specificity", "n"))


APPROX_TOP_CRIMES_SQL = """
WITH counts AS (
  SELECT d.description, d.desc_specificity, count(*) AS n
  FROM crime c JOIN crime_description d ON c.crime_description_id = d.id GROUP BY ALL)
SELECT description, desc_specificity, n FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
"""
