"""National contact list: identity, consent and eligibility of contacts in each hub's territory.

Consent and identity are computed once for the whole country, by ``vanid``, and only then
joined to the per-hub territory addresses, so overlapping hubs share that work.

Every "one row per key, the best by some order" step is a grouped ``min_by``/``max_by``
over a struct of (order, tie-break) rather than a ranking window.  Keys that can be hot (an
email shared by many records) are reduced map-side before the shuffle, so a hot key never
gathers all of its rows in one task; keys naming one person are shuffled first (see
``_best``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import config
from rosterkit.functions import scalars as fx
from rosterkit.operators.geo import territory_addresses

ADDRESS_COLUMNS = ["hub", "contactsaddressid", "vanid", "zip5", "datemodified"]
CONTACT_COLUMNS = ["hub", "vanid", "first_name", "last_name", "email", "phone", "birthyear", "date_joined"]
NATIONAL_COLUMNS = ["hub", "vanid", "first_name", "last_name", "email", "phone", "date_joined", "birthyear"]


def _best(df: DataFrame, keys: list[str], order: Column, cols: list[str], pick=F.max_by,
          per_entity: bool = False) -> DataFrame:
    """One row per ``keys``: the row maximising (or, with ``F.min_by``, minimising) ``order``.

    ``per_entity`` marks keys naming one person, whose few rows a map-side partial
    aggregation would barely reduce: the rows are shuffled on the key first and aggregated
    once after the shuffle.  Other keys (an email shared by many people) keep the map-side
    reduction, which protects against a hot key.
    """
    row = F.struct(*[F.col(c) for c in cols])
    source = df.repartition(*keys) if per_entity else df
    return source.groupBy(*keys).agg(pick(row, order).alias("_best")).select(
        *keys, *[F.col("_best")[c].alias(c) for c in cols]
    )


def latest_address(territory_addresses: DataFrame) -> DataFrame:
    """Per (hub, vanid): the in-territory address with the latest datemodified.

    Ties go to the smallest contactsaddressid.  Only addresses inside the hub's territory
    compete, so a person who moved away keeps their older in-territory address.
    """
    order = F.struct(F.col("datemodified"), -F.col("contactsaddressid"))
    return _best(
        territory_addresses, ["hub", "vanid"], order, ["contactsaddressid", "zip5", "datemodified"],
        per_entity=True,
    ).select(*ADDRESS_COLUMNS)


def exclude_merged(df: DataFrame, merged_contacts: DataFrame) -> DataFrame:
    """Rows whose vanid is not a retired duplicate id; a null dupvanid removes nothing."""
    retired = merged_contacts.where(F.col("dupvanid").isNotNull()).select(
        F.col("dupvanid").alias("vanid")
    )
    return df.join(retired, "vanid", "left_anti").select(*df.columns)


def first_email(emails: DataFrame, pick: str = "oldest") -> DataFrame:
    """Each vanid's earliest-created email (``pick='newest'``: the latest); ties to the smallest
    contactsemailid."""
    return _pick_by_creation(emails, "contactsemailid", "email", pick)


def first_phone(phones: DataFrame, pick: str = "oldest") -> DataFrame:
    """Each vanid's earliest-created phone (``pick='newest'``: the latest); ties to the smallest
    contactsphoneid."""
    return _pick_by_creation(phones, "contactsphoneid", "phone", pick)


def _pick_by_creation(df: DataFrame, id_col: str, value: str, pick: str) -> DataFrame:
    if pick == "oldest":
        order, chooser = F.struct(F.col("datecreated"), F.col(id_col)), F.min_by
    elif pick == "newest":
        order, chooser = F.struct(F.col("datecreated"), -F.col(id_col)), F.max_by
    else:
        raise ValueError(f"pick must be 'oldest' or 'newest', not {pick!r}")
    return _best(df, ["vanid"], order, [id_col, value, "datecreated"], chooser, per_entity=True)


def current_addresses_only(addresses: DataFrame, territory_addrs: DataFrame) -> DataFrame:
    """Territory address rows that are also their person's newest address anywhere.

    The default keeps a person who moved away in their old hub (the newest address among the
    hub's own); this variant keeps them only where they live now.  Ties as ``latest_address``.
    """
    order = F.struct(F.col("datemodified"), -F.col("contactsaddressid"))
    newest = _best(addresses, ["vanid"], order, ["contactsaddressid"], per_entity=True)
    return territory_addrs.join(newest, ["vanid", "contactsaddressid"], "left_semi").select(*ADDRESS_COLUMNS)


def consenting_values(
    optins: DataFrame,
    channel: str,
    statuses: tuple[int, ...],
    committee_id: int = config.NATIONAL_COMMITTEE,
) -> DataFrame:
    """(value) of one channel with a consenting status in ``committee_id``, each once."""
    return (
        optins.where(
            (F.col("channel") == channel)
            & F.col("statusid").isin(*statuses)
            & (F.col("committeeid") == committee_id)
        )
        .select("value")
        .distinct()
    )


def subscribed_email(
    first_emails: DataFrame, optins: DataFrame, committee_id: int = config.NATIONAL_COMMITTEE
) -> DataFrame:
    """(vanid, email) where the earliest email is subscribed; no fallback to later emails."""
    subscribed = consenting_values(optins, "email", config.EMAIL_SUBSCRIBED, committee_id)
    return first_emails.join(
        subscribed.withColumnRenamed("value", "email"), "email", "left_semi"
    ).select("vanid", "email")


def opted_in_phone(
    first_phones: DataFrame, optins: DataFrame, committee_id: int = config.NATIONAL_COMMITTEE
) -> DataFrame:
    """(vanid, phone) where the earliest phone is opted in; no fallback to later phones."""
    opted = consenting_values(optins, "phone", config.PHONE_OPTED_IN, committee_id)
    return first_phones.join(opted.withColumnRenamed("value", "phone"), "phone", "left_semi").select(
        "vanid", "phone"
    )


def people(contacts: DataFrame, emails: DataFrame, phones: DataFrame, optins: DataFrame,
           committee_id: int = config.NATIONAL_COMMITTEE) -> DataFrame:
    """(vanid, first_name, last_name, email, phone, birthyear, dob) of consenting contacts.

    A contact needs a subscribed earliest email; the phone is the opted-in earliest phone or
    null.  Computed once nationally, independent of hubs.
    """
    email = subscribed_email(first_email(emails), optins, committee_id)
    phone = opted_in_phone(first_phone(phones), optins, committee_id)
    return (
        contacts.join(email, "vanid")
        .join(phone, "vanid", "left")
        .select(
            "vanid",
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "email",
            "phone",
            F.year("dob").alias("birthyear"),
            "dob",
        )
    )


def assemble_contacts(current_addresses: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per hub and contact: identity and consent joined to the territory address.

    ``date_joined`` is the address's modification time shifted from the source's EST clock
    to UTC.
    """
    return current_addresses.join(persons, "vanid").select(
        "hub", "vanid", "first_name", "last_name", "email", "phone", "birthyear",
        fx.source_time_to_utc(F.col("datemodified")).alias("date_joined"),
    )


def adult_filter(df: DataFrame, as_of: dt.datetime = config.AS_OF, min_age: int = config.MIN_AGE) -> DataFrame:
    """Rows with year(as_of) - birthyear > min_age - 1; an unknown birth year is dropped."""
    return df.where(F.lit(as_of.year) - F.col("birthyear") > min_age - 1)


def dedupe_by_email(contacts: DataFrame) -> DataFrame:
    """One contact per (hub, email): the latest date_joined, ties to the smallest vanid."""
    order = F.struct(F.col("date_joined"), -F.col("vanid"))
    cols = [c for c in NATIONAL_COLUMNS if c not in ("hub", "email")]
    return _best(contacts, ["hub", "email"], order, cols).select(*NATIONAL_COLUMNS)


def national_contacts(
    territory_addrs: DataFrame,
    merged_contacts: DataFrame,
    persons: DataFrame,
    as_of: dt.datetime = config.AS_OF,
    all_addresses: DataFrame | None = None,
) -> DataFrame:
    """Eligible national contacts per hub: in territory, consenting, adult, one per email.

    ``territory_addrs`` are the hubs' territory address rows (already limited to changed
    addresses for an incremental sync); ``persons`` is ``people(...)``.  Given the whole
    address table as ``all_addresses``, a person counts only where their newest address is
    (``current_addresses_only``).
    """
    if all_addresses is not None:
        territory_addrs = current_addresses_only(all_addresses, territory_addrs)
    current = exclude_merged(latest_address(territory_addrs), merged_contacts)
    assembled = assemble_contacts(current, persons.where(F.col("dob").isNotNull()))
    return dedupe_by_email(adult_filter(assembled, as_of))


def subscribed_any_email(emails: DataFrame, optins: DataFrame,
                         committee_id: int = config.NATIONAL_COMMITTEE) -> DataFrame:
    """(vanid, email): each person's earliest-created subscribed email, ties to the smallest id."""
    subscribed = consenting_values(optins, "email", config.EMAIL_SUBSCRIBED, committee_id)
    hits = emails.join(subscribed.withColumnRenamed("value", "email"), "email", "left_semi")
    order = F.struct("datecreated", "contactsemailid")
    return _best(hits, ["vanid"], order, ["email"], F.min_by, per_entity=True)


def consent_gaps(current_addresses: DataFrame, emails: DataFrame, optins: DataFrame,
                 committee_id: int = config.NATIONAL_COMMITTEE) -> DataFrame:
    """Territory contacts lost because the earliest email is unsubscribed but a later one is not.

    One row per hub and vanid: the earliest email and the earliest-created subscribed one.
    """
    firsts = first_email(emails)
    lost = firsts.join(subscribed_email(firsts, optins, committee_id), "vanid", "left_anti")
    gaps = lost.select("vanid", F.col("email").alias("first_email")).join(
        subscribed_any_email(emails, optins, committee_id).withColumnRenamed("email", "later_subscribed"),
        "vanid",
    )
    return current_addresses.select("hub", "vanid").join(gaps, "vanid").select(
        "hub", "vanid", "first_email", "later_subscribed"
    )


def national_watermark(roster: DataFrame) -> DataFrame:
    """(hub, watermark): the greatest date_joined of the hub's national-list roster rows."""
    return (
        roster.where((F.col("source") == config.SOURCE_NATIONAL) & F.col("date_joined").isNotNull())
        .groupBy("hub")
        .agg(F.max("date_joined").alias("watermark"))
    )


def addresses_since(
    addresses: DataFrame,
    territory: DataFrame,
    marks: DataFrame,
    grace_seconds: int = config.WATERMARK_GRACE_SECONDS,
) -> DataFrame:
    """Territory addresses modified (in UTC) strictly after the hub's watermark plus ``grace``.

    Hubs without a watermark keep every address.  ``territory`` is (hub, zip) and ``marks``
    (hub, watermark), one row per hub at most.  The small territory table takes the watermark
    to the addresses, which are joined once, by zip.
    """
    marked = territory.select("hub", "zip").join(F.broadcast(marks), "hub", "left")
    return territory_addresses(addresses, marked).where(_changed(grace_seconds)).select(*ADDRESS_COLUMNS)


def _changed(grace_seconds: int) -> Column:
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(grace_seconds))
    return F.col("watermark").isNull() | (fx.source_time_to_utc(F.col("datemodified")) > F.col("watermark") + grace)


def territory_since(territory_addrs: DataFrame, marks: DataFrame, grace_seconds: int = config.WATERMARK_GRACE_SECONDS) -> DataFrame:
    """``addresses_since`` for address rows whose hubs are known already."""
    return territory_addrs.join(F.broadcast(marks), "hub", "left").where(_changed(grace_seconds)).select(*ADDRESS_COLUMNS)
