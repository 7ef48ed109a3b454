"""Customer ages from the birth dates of customer master deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The day on which ages are counted unless a caller names another.
AGES_AS_OF = "2019-12-31"


def birth_date(text: str) -> Column:
    """A typed birth date, or NULL unless it is a real date.

    Readable are yyyy-MM-dd and MM/dd/yyyy with leading zeros, with any spaces
    around them.
    """
    trimmed = F.trim(F.col(text))

    def date(pattern: str, year: int, month: int, day: int) -> Column:
        def number(group: int) -> Column:
            return F.regexp_extract(trimmed, pattern, group).try_cast("int")

        zero = F.lit(0)
        return F.try_make_timestamp_ntz(
            number(year), number(month), number(day), zero, zero, zero
        ).cast("date")

    return F.coalesce(
        date(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", 1, 2, 3),
        date(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", 3, 1, 2),
    )


def customer_ages(master: DataFrame, as_of: str = AGES_AS_OF) -> DataFrame:
    """Every customer of the master with the completed years of age on ``as_of``.

    Of a customer's readable birth dates the one delivered last counts. The age
    is NULL without one, and for a birth after ``as_of``.
    """
    day = F.lit(as_of).cast("date")
    born = birth_date("birth_date")
    before_birthday = F.date_format(day, "MMdd") < F.date_format("_born", "MMdd")
    years = F.year(day) - F.year("_born") - before_birthday.cast("int")
    return (
        master.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "cm_row", born.alias("_born"))
        .groupBy("customer_id")
        .agg(F.max_by("_born", F.when(F.col("_born").isNotNull(), F.col("cm_row"))).alias("_born"))
        .select("customer_id", F.when(F.col("_born") <= day, years).cast("int").alias("age"))
    )


def unreadable_birth_dates(master: DataFrame) -> DataFrame:
    """Master rows whose birth date is filled but no readable date."""
    return master.filter(
        (F.trim("birth_date") != "") & birth_date("birth_date").isNull()
    ).withColumn("reject_reason", F.lit("birth_date"))
