"""Training job settings: `key=value` lines with `#` comments, one text per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.cells import strip_control

# Largest number of jobs read in one run.
JOB_LIMIT = 10_000


def parse_settings(specs: DataFrame) -> DataFrame:
    """One row per job: job_id, job_name, submitted_at and a settings map.

    Lines are split at the first '=' and both sides stripped; blank lines,
    '#' comments and lines without '=' are ignored; a repeated key keeps its
    last value.
    """
    lines = specs.select("job_id", "job_name", "submitted_at",
                         F.posexplode(F.split(F.col("properties"), "\n")).alias("pos", "raw"))
    line = strip_control(F.col("raw"))
    kv = (lines.withColumn("line", line)
               .where((F.col("line") != "") & ~F.col("line").startswith("#")
                      & (F.locate("=", F.col("line")) > 0))
               .withColumn("key", strip_control(F.substring_index(F.col("line"), "=", 1)))
               .withColumn("value", strip_control(F.expr("substring(line, locate('=', line) + 1)"))))
    last = kv.groupBy("job_id", "key").agg(F.max_by("value", "pos").alias("value"))
    settings = last.groupBy("job_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("settings"))
    return specs.select("job_id", "job_name", "submitted_at").join(settings, "job_id", "left")


def setting_pairs(text: Column | str, between: str = "\n", sign: str = "=") -> Column:
    """The settings in a text, in order, as an array of (key, value), without a shuffle.

    The rules are those of `parse_settings`; a null text gives null.
    """
    lines = F.filter(F.transform(F.split(text, between), strip_control),
                     lambda line: ~line.startswith("#") & line.contains(sign))
    return F.transform(lines, lambda line: F.struct(
        strip_control(F.substring_index(line, sign, 1)).alias("key"),
        strip_control(F.substr(line, F.instr(line, sign) + F.lit(1))).alias("value")))


def last_value(pairs: Column | str, key: str) -> Column:
    """The last value that `setting_pairs` has for `key`, or null."""
    return F.try_element_at(F.filter(pairs, lambda p: p["key"] == key), F.lit(-1))["value"]


def collect_jobs(specs: DataFrame) -> list[tuple[int, str, dict[str, str]]]:
    """(job_id, job_name, settings) of every job, ordered by job_id (checked to be few)."""
    parsed = parse_settings(specs)
    n = parsed.count()
    if n > JOB_LIMIT:
        raise ValueError(f"{n} jobs exceed the limit of {JOB_LIMIT} per run")
    rows = parsed.orderBy("job_id").collect()
    return [(int(r["job_id"]), r["job_name"], dict(r["settings"] or {})) for r in rows]


def parse_params(text: str | None) -> dict[str, float]:
    """`name:value` pairs separated by commas; raises on a malformed pair."""
    out: dict[str, float] = {}
    for part in (text or "").split(","):
        part = part.strip()
        if not part:
            continue
        name, sep, value = part.partition(":")
        if not sep:
            raise ValueError(f"malformed parameter {part!r}")
        out[name.strip()] = float(value.strip())
    return out
