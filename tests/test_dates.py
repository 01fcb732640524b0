import datetime as dt

from pyspark.sql import functions as F

from blotter.functions.dates import on_day, parse_day_text
from fixtures import crimes


def test_day_prefilter_matches_the_day_rule(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/odd/crime.parquet")
    # Made-up texts around one day.
    extra = crimes(spark, [(1, t, "BRONX", 1, 1) for t in
                           ["5/6/2012", "05/06/2012", " 05/6/2012  ", "005/06/2012", "05/06/2012\\t", "5/06/12"]])
    table = stored.unionByName(extra)
    for day in (dt.date(2012, 5, 6), dt.date(2012, 2, 29), dt.date(2012, 12, 31), dt.date(2011, 1, 1)):
        by_rule = table.where(parse_day_text(F.col("date")) == F.lit(day)).count()
        assert on_day(table, day).count() == by_rule


def _plain_day(text):
    """The day rule read in plain Python: spaces trimmed, M/D/YYYY with 1-2 digit parts, a real date."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def test_day_rule_on_generated_texts(spark):
    import random

    rng = random.Random(7)
    pieces = ["0", "1", "2", "3", "9", "12", "29", "30", "31", "02", "13", "00", "O", " ", "/", "-", "\t", "١"]
    texts = []
    for _ in range(3000):
        m, d = rng.randint(0, 14), rng.randint(0, 33)
        y = rng.choice([2011, 2012, 2013, 1900, 2000, 999, 20120])
        base = f"{m:0{rng.choice([1, 2])}d}/{d:0{rng.choice([1, 2])}d}/{y}"
        if rng.random() < 0.3:
            i = rng.randrange(len(base) + 1)
            base = base[:i] + rng.choice(pieces) + base[i:]
        if rng.random() < 0.2:
            base = " " * rng.randint(1, 2) + base + " " * rng.randint(0, 2)
        texts.append(base)
    rows = spark.createDataFrame([(t,) for t in texts], "date string").select(
        "date", parse_day_text(F.col("date")).alias("day")).collect()
    for r in rows:
        assert r.day == _plain_day(r.date), r.date
