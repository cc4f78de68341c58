"""Interest-form and data-entry responses: collapsing repeat submissions, digests, merges.

A person may submit the form many times.  Their submissions become one record per
(hub, channel, email): the first submission's fixed fields, and per question the first
answer followed by every later non-blank answer, in sheet row order.  Order is carried by
``row_seq`` and ``pos`` explicitly; nothing relies on partition order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators import members
from rosterkit.operators.ordering import append_rows
from rosterkit.session import stored
from rosterkit.sources.roster import conform_roster

FIXED_FIELDS = ["date_joined", "first_name", "last_name", "phone", "zipcode", "birthyear"]
COLLAPSED_COLUMNS = ["hub", "channel", "email", "row_seq", *FIXED_FIELDS, "answers"]
KEY = ["hub", "channel", "email"]


def collapse_responses(responses: DataFrame) -> DataFrame:
    """One record per (hub, channel, stored email) of rows whose email is not blank.

    The lowest row_seq supplies the fixed fields, as stored, even when blank.  ``answers``
    has one element per ``pos`` seen in any of the person's rows, ascending: the question
    text of the first row having it, and the first row's answer (missing counts as '')
    followed by ', ' and each later non-blank answer in row order.
    """
    rows = responses.where(~fx.is_blank("email"))
    fixed = F.struct("row_seq", *FIXED_FIELDS)
    heads = rows.groupBy(*KEY).agg(F.min_by(fixed, F.col("row_seq")).alias("_f")).select(
        *KEY, *[F.col("_f")[c].alias(c) for c in ["row_seq", *FIXED_FIELDS]]
    )
    cells = rows.select(*KEY, F.col("row_seq").alias("_seq"), F.inline(F.col("answers")))
    answer = F.coalesce(F.col("answer"), F.lit(""))
    # Questions are put together before they meet the first row, so a busy email's answers
    # are spread over its questions and only the results are joined.
    given = F.array_sort(F.collect_list(F.when(answer != "", F.struct("_seq", answer.alias("a")))))
    per_question = (
        cells.groupBy(*KEY, "pos").agg(F.min_by("question", "_seq").alias("question"), given.alias("_given"))
        # A copied sheet row lies next to its original and must not add its answer twice.
        .withColumn("_given", F.filter("_given", lambda x, i: (i == 0) | (x != F.get("_given", i - 1))))
    )
    asked = per_question.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "question", "_given"))).alias("_asked"))

    def joined(q: Column) -> Column:
        """The first row's answer, which may be blank, and each later one after a comma."""
        texts = F.transform(q["_given"], lambda x: x["a"])
        lead = (F.size(texts) == 0) | (F.get(q["_given"], 0)["_seq"] == F.col("row_seq"))
        return F.concat(F.when(lead, "").otherwise(", "), F.array_join(texts, ", "))

    answers = F.transform("_asked", lambda q: F.struct(q["pos"].alias("pos"), q["question"].alias("question"), joined(q).alias("answer")))
    empty = F.array().cast("array<struct<pos:int,question:string,answer:string>>")
    return heads.join(asked, KEY, "left").withColumn("answers", answers).select(
        *[c for c in COLLAPSED_COLUMNS if c != "answers"],
        F.coalesce(F.col("answers"), empty).alias("answers"),
    )


def response_digest(
    collapsed: DataFrame,
    max_cells: int = config.DIGEST_MAX_CELLS,
    header_chars: int = config.DIGEST_HEADER_CHARS,
    notice: str = config.OVERFLOW_NOTICE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(hub, channel, email, digest, overflow) for each collapsed record, and its columns in ``keep``.

    ``cells`` counts non-blank fixed fields (email included) and non-blank answers; above
    ``max_cells`` the digest is the fixed notice.  Otherwise one line per non-blank answer
    in ``pos`` order: the question's first ``header_chars`` characters, ': ', the answer
    and a newline.
    """
    fixed = ["date_joined", "first_name", "last_name", "email", "phone", "zipcode", "birthyear"]
    filled = sum((F.when(~fx.is_blank(c), 1).otherwise(0) for c in fixed), F.lit(0))
    answered = F.filter("answers", lambda a: F.coalesce(a["answer"], F.lit("")) != "")
    cells = filled + F.size(answered)
    lines = F.transform(
        answered,
        lambda a: F.concat(
            fx.clip_text(F.coalesce(a["question"], F.lit("")), header_chars),
            F.lit(": "),
            a["answer"],
            F.lit("\n"),
        ),
    )
    overflow = cells > max_cells
    return collapsed.select(
        *KEY,
        F.when(overflow, F.lit(notice)).otherwise(F.array_join(lines, "")).alias("digest"),
        overflow.alias("overflow"),
        *keep,
    )


def respondent_fields(collapsed: DataFrame, as_of: dt.datetime | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Roster-typed contact fields of collapsed records.

    Names, phone and zip as stored (blank as null); birthyear the trimmed whole number or
    null; date_joined the sheet time, or ``as_of`` (null without one) when blank or invalid.
    """
    joined = fx.parse_sheet_time("date_joined")
    return collapsed.select(
        *KEY,
        "row_seq",
        fx.blank_to_null("first_name").alias("first_name"),
        fx.blank_to_null("last_name").alias("last_name"),
        fx.blank_to_null("phone").alias("phone"),
        fx.blank_to_null("zipcode").alias("zipcode"),
        fx.parse_whole_number("birthyear", "int").alias("birthyear"),
        (joined if as_of is None else F.coalesce(joined, fx.ts_literal(as_of))).alias("date_joined"),
        *keep,
    )


def respondents(fields: DataFrame) -> DataFrame:
    """One record per hub and email from the respondent fields and digests of both channels.

    Contact fields are those of the form record when there is one, else of the data-entry record;
    ``part`` (0 form, 1 data entry) and ``record_seq`` name that record, ``form`` and ``entry`` are
    the digests.
    """
    form = F.col("channel") == config.CHANNEL_FORM
    contact = F.struct(
        F.when(form, 0).otherwise(1).alias("part"), F.col("row_seq").alias("record_seq"),
        "first_name", "last_name", "phone", "zipcode", "birthyear", "date_joined",
    )
    return fields.groupBy("hub", "email").agg(
        F.min_by(contact, F.when(form, 0).otherwise(1)).alias("contact"),
        F.max(F.when(form, F.col("digest"))).alias("form"),
        F.max(F.when(~form, F.col("digest"))).alias("entry"),
    ).select("hub", "email", "form", "entry", "contact.*")


def unrestricted_view(collapsed: DataFrame, digests: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Every form and data-entry person per hub with contact fields and both digests.

    Contact fields come from the form record when there is one, else the data-entry record.
    Keyed by (hub, email); holds no event or national-list data.
    """
    return unrestricted_rows(respondents(respondent_fields(collapsed, as_of).join(digests.select(*KEY, "digest"), KEY)), as_of)


def unrestricted_rows(people: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``respondents`` as rows of the unrestricted list; an unknown join time becomes ``as_of``."""
    return people.select(
        "hub", "first_name", "last_name", "email", "phone",
        F.coalesce("date_joined", fx.ts_literal(as_of)).alias("date_joined"),
        F.col("form").alias("interest_form_responses"), F.col("entry").alias("data_entry_data"),
        "zipcode", "birthyear",
    )


def new_respondents(collapsed: DataFrame, roster: DataFrame) -> DataFrame:
    """(hub, email, channel, row_seq) of respondents on no roster row of their hub.

    The channel is the form when the person has a form record (the form is merged first,
    so data entry then matches the new row), else data entry.
    """
    on_roster = roster.where(F.col("email").isNotNull()).select("hub", "email").distinct()
    form_first = F.when(F.col("channel") == config.CHANNEL_FORM, 0).otherwise(1)
    rec = F.struct("channel", "row_seq")
    return (
        collapsed.join(on_roster, ["hub", "email"], "left_anti")
        .groupBy("hub", "email")
        .agg(F.min_by(rec, form_first).alias("_r"))
        .select("hub", "email", F.col("_r.channel").alias("channel"), F.col("_r.row_seq").alias("row_seq"))
    )


def merge_digests(
    roster: DataFrame, fields: DataFrame, as_of: dt.datetime = config.AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Upsert both channels' collapsed records into the rosters of their hubs, in one pass.

    ``fields`` holds the respondent fields (``respondent_fields``) and ``digest`` of each record.
    The first roster row of a matching email takes the person's digests and, if it is an
    unclaimed national-list row, is claimed; every other existing row has both digests
    cleared.  People on no roster row are appended as hot leads after the hub's last row:
    first those with a form record, then those with data entry only, each part in the order
    of first submissions and with the contact fields of that record.

    Returns (updated existing rows, appended rows), both typed as the roster.
    """
    placed = stored(members.place(respondents(fields), roster))
    matched_roster = members.attach_placed(roster, placed.select("hub", "email", "first", "form", "entry"))
    updated = conform_roster(matched_roster, **digest_values(as_of))
    return updated, append_respondents(roster, placed.where(F.col("first").isNull()).drop("first"))


def digest_values(as_of: dt.datetime) -> dict[str, Column]:
    """What the response sync sets on a roster row with ``matched``, ``feed_form`` and ``feed_entry``."""
    matched = F.col("matched")
    return {
        "interest_form_responses": F.when(matched, F.col("feed_form")),
        "data_entry_data": F.when(matched, F.col("feed_entry")),
        "date_claimed": members.claim_expr(matched, as_of),
    }


def append_respondents(roster: DataFrame, people: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``respondents`` on no row of ``roster`` as its next rows: form records first, in sheet order."""
    return conform_roster(
        append_rows(roster, people, ["part", "record_seq"]),
        keep,
        status=F.lit(config.STATUS_HOT),
        source=F.when(F.col("part") == 0, config.SOURCE_FORM).otherwise(config.SOURCE_ENTRY),
        interest_form_responses=F.col("form"),
        data_entry_data=F.col("entry"),
    )
