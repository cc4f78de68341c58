"""What became of failed CRM deliveries: outcomes per retry run, and each failure's whole story."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.corrections import correct_letters
from rosterkit.operators.crm import DEAD_LETTER_SCHEMA
from rosterkit.plans.inputs import Inputs
from rosterkit.session import cut, run_dir
from rosterkit.sources import sinks


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retry run: letters replayed, accepted by the CRM, and failed again.

    A letter sent several times in one run counts once, as accepted if any attempt was; no
    answer is not acceptance.
    """
    inputs = Inputs(spark, data_dir)
    letters = inputs.retry_deliveries.join(inputs.dead_letters.select("letter_id"), "letter_id", "left_semi")
    ok = F.coalesce(F.bool_or("ok"), F.lit(False)).alias("ok")
    return letters.groupBy("run_at", "letter_id").agg(ok).groupBy("run_at").agg(
        F.count("*").alias("replayed"), F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("failed_again")
    )


def first_letters(letters: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(letter_id, origin): letters share an ``origin`` when they follow from one failure.

    A letter written by a failed retry follows the letter which that retry replayed.  Every step
    doubles the length of the path that a letter looks back on, so chains of any length take a
    number of steps that grows with their logarithm.  Letters that follow each other in a circle
    take the smallest of them as origin.
    """
    replayed = deliveries.select("delivery_id", F.col("letter_id").alias("earlier")).join(
        letters.select(F.col("letter_id").alias("earlier")), "earlier", "left_semi"
    )
    paths = cut(letters.join(replayed, "delivery_id", "left").select(
        "letter_id", F.coalesce("earlier", "letter_id").alias("back"), F.col("letter_id").alias("least")
    ))
    for _ in range(paths.count().bit_length() + 1):
        ahead = paths.select(F.col("letter_id").alias("back"), F.col("back").alias("_back"), F.col("least").alias("_least"))
        longer = cut(paths.join(ahead, "back"))
        paths = longer.select("letter_id", F.col("_back").alias("back"), F.least("least", "_least").alias("least"))
        if longer.where("back <> _back").isEmpty():
            break
    ends = paths.select(F.col("letter_id").alias("back"), F.col("least").alias("origin"))
    return paths.join(ends, "back").select("letter_id", "origin")


def _cases(inputs: Inputs) -> DataFrame:
    """Failure cases as ``crm_failure_cases`` reports them, each with the id of its ``last_letter``."""
    origins = cut(first_letters(inputs.dead_letters, inputs.retry_deliveries))
    latest = F.struct("date", "letter_id")
    letters = inputs.dead_letters.join(origins, "letter_id").groupBy("origin").agg(
        F.min("letter_id").alias("case_id"), F.min_by("hub", "letter_id").alias("hub"),
        F.count("*").alias("letters"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("error", latest).alias("last_error"), F.max_by("letter_id", latest).alias("last_letter"),
    )
    sent = inputs.retry_deliveries.join(origins, "letter_id").groupBy("origin").agg(
        F.count("*").alias("deliveries"), F.bool_or("ok").alias("resolved")
    )
    return letters.join(sent, "origin", "left").select(
        "case_id", "hub", "letters", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        "first_date", "last_date", F.coalesce("resolved", F.lit(False)).alias("resolved"), "last_error", "last_letter",
    )


def crm_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed delivery followed through its retries and repeat failures, one row per case."""
    return _cases(Inputs(spark, data_dir)).drop("last_letter")


def correct_dead_letters(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The last letter of every failure that no retry resolved, corrected from its hub's roster.

    Writes the letters that can be sent to ``letters`` below ``target_dir`` (a new folder by default), as
    the CSV that ``sources.sinks.read_corrected_csv`` reads for a retry, and the others to ``unsendable``.
    """
    target = target_dir or run_dir(spark, "correct_dead_letters")
    inputs = Inputs(spark, data_dir)
    open_cases = _cases(inputs).where("NOT resolved").select("case_id", F.col("last_letter").alias("letter_id"))
    corrected = cut(correct_letters(inputs.dead_letters.join(open_cases, "letter_id"), inputs.roster))
    ready = corrected.where("sendable").select(*[F.col(c).cast("string") for c in DEAD_LETTER_SCHEMA.names])
    sinks.write_letters_csv(ready, f"{target}/letters")
    sinks.write_table(corrected.where("NOT sendable"), f"{target}/unsendable")
    return corrected.select("case_id", "letter_id", "hub", "first", "last", "email", "phone", "zip", "sendable")


# Reference SQL (DuckDB) over the input tables registered as views by name.
RETRY_OUTCOMES_SQL = """
WITH r AS (
  SELECT run_at, letter_id, coalesce(bool_or(ok), false) AS ok FROM retry_deliveries
  WHERE letter_id IN (SELECT letter_id FROM dead_letters) GROUP BY ALL
)
SELECT run_at, count(*) AS replayed, count(*) FILTER (WHERE ok) AS accepted,
  count(*) FILTER (WHERE NOT ok) AS failed_again
FROM r GROUP BY run_at
"""

_CASES_SQL = """
WITH RECURSIVE links AS (
  SELECT l.letter_id AS a, d.letter_id AS b FROM dead_letters l JOIN retry_deliveries d USING (delivery_id)
  WHERE d.letter_id IN (SELECT letter_id FROM dead_letters)
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  SELECT letter_id AS a, letter_id AS b FROM dead_letters
  UNION
  SELECT r.a, w.b FROM reach r JOIN both_ways w ON w.a = r.b
),
cases AS (SELECT a AS letter_id, min(b) AS case_id FROM reach GROUP BY a),
sent AS (
  SELECT case_id, count(*) AS deliveries, coalesce(bool_or(ok), false) AS resolved
  FROM retry_deliveries JOIN cases USING (letter_id) GROUP BY case_id
),
told AS (
  SELECT case_id, arg_min(hub, letter_id) AS hub, count(*) AS letters, min(date) AS first_date, max(date) AS last_date
  FROM dead_letters JOIN cases USING (letter_id) GROUP BY case_id
),
last AS (
  SELECT case_id, error AS last_error, letter_id AS last_letter FROM dead_letters JOIN cases USING (letter_id)
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY date DESC, letter_id DESC) = 1
)
SELECT case_id, hub, letters, coalesce(deliveries, 0) AS deliveries, first_date, last_date,
  coalesce(resolved, false) AS resolved, last_error, last_letter
FROM told JOIN last USING (case_id) LEFT JOIN sent USING (case_id)
"""

CRM_FAILURE_CASES_SQL = f"SELECT * EXCLUDE (last_letter) FROM ({_CASES_SQL})"

_PERSON_SQL = "translate(trim({c}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_DIGITS_SQL = "regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g')"
CORRECT_DEAD_LETTERS_SQL = f"""
WITH l AS (
  SELECT case_id, letter_id, d.hub, coalesce(first, '') AS first, coalesce(last, '') AS last,
    trim(replace(coalesce(email, ''), ' at ', '@'), ' ') AS email, right({_DIGITS_SQL.format(c="phone")}, 10) AS p,
    left({_DIGITS_SQL.format(c="zip")}, 5) AS z
  FROM ({_CASES_SQL}) c JOIN dead_letters d ON d.letter_id = c.last_letter WHERE NOT resolved
),
r AS (
  SELECT hub, row_seq, {_PERSON_SQL.format(c="email")} AS person, right({_DIGITS_SQL.format(c="phone")}, 10) AS rp,
    left({_DIGITS_SQL.format(c="zipcode")}, 5) AS rz
  FROM roster
),
h AS (
  SELECT case_id, arg_min(rp, row_seq) FILTER (length(rp) = 10 AND ends_with(rp, p)) AS hp,
    arg_min(rz, row_seq) FILTER (length(rz) = 5) AS hz
  FROM l JOIN r ON r.hub = l.hub AND r.person = {_PERSON_SQL.format(c="l.email")} WHERE person <> '' GROUP BY case_id
)
SELECT case_id, letter_id, hub, first, last, email, CASE WHEN length(p) = 10 THEN p ELSE coalesce(hp, '') END AS phone,
  CASE WHEN length(z) >= 3 THEN lpad(z, 5, '0') ELSE coalesce(hz, '') END AS zip,
  regexp_full_match(email, '[^@]+@[^@]+') AS sendable
FROM l LEFT JOIN h USING (case_id)
"""
