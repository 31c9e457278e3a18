"""Column expressions that encode scalar values as model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def yes_flag(flag: Column) -> Column:
    """Return 1 if the flag is exactly 'Y' and 0 otherwise, including for null."""
    return flag.eqNullSafe("Y").cast("int")


def day_of_week(day: Column) -> Column:
    """Return the day of week (Sunday=0 to Saturday=6), or null for a missing or malformed date."""
    return F.dayofweek(day.try_cast("date")) - 1


def week_start(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, day_of_week(day))


def capped_ratio(value: Column, cap: Column) -> Column:
    """Return ``value / cap``, or 1 above the cap. Null inputs and 0 / 0 yield null."""
    return F.when(value > cap, 1.0).otherwise(F.try_divide(value, cap))
