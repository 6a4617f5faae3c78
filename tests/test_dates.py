"""The pushable date-text condition never drops a row whose parsed date is in the window."""

import datetime as dt
import random

from pyspark.sql import functions as F

from productgraph.functions.dates import may_fall_between, parse_review_date


def test_window_condition_keeps_every_date_in_range(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(3000):
        y, m, d = rng.choice([2004, 2005, 2006]), rng.randint(1, 12), rng.randint(1, 31)
        form = rng.choice(["{y}-{m}-{d}", "{y}-{m:02d}-{d:02d}", " {y}-{m}-{d}", "{y}-{m}-{d}\r", "\t{y}-{m:02d}-{d}"])
        texts.append(form.format(y=y, m=m, d=d))
    texts += ["2005-6-28", "2005-7-6", "2005-06-28", "2005-07-06", "0000-0-0", "2005-2-30", "", None, "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    start, end = dt.date(2005, 6, 28), dt.date(2005, 7, 6)
    day = parse_review_date(F.col("t"))
    missed = df.where(day.between(F.lit(start), F.lit(end)) & ~may_fall_between(F.col("t"), start, end))
    assert missed.count() == 0
    kept = df.where(day.between(F.lit(start), F.lit(end))).count()
    assert kept >= 4
