"""Erasing people who ask for it, from tables made up for the test."""

from __future__ import annotations

from tables import response, roster_row, write_tables

from rosterkit.plans.people import erase_people


def test_everybody_linked_to_a_request_goes(spark, tmp_path):
    asked = {"channel": "email", "statusid": 0, "committeeid": 80541}
    kept = {"channel": "email", "statusid": 2, "committeeid": 80541}
    phone = {"channel": "phone", "statusid": 1, "committeeid": 80541}
    folder = write_tables(spark, {
        # Ann asks; her second email is known from the national list, and from there a retired id.
        "optins": [{**asked, "value": " Ann@X.org"}, {**asked, "value": "  "}, {**kept, "value": "bob@x.org"}, {**asked, "committeeid": 1, "value": "bob@x.org"},
                   {**phone, "value": "111"}, {**phone, "value": "222"}, {**phone, "value": "333"}],
        "emails": [{"contactsemailid": 1, "vanid": 1, "email": "ann@x.org"}, {"contactsemailid": 2, "vanid": 1, "email": "ann2@x.org"},
                   {"contactsemailid": 3, "vanid": 5, "email": "bob@x.org"}],
        "contacts": [{"vanid": v} for v in (1, 2, 5)],
        "merged_contacts": [{"vanid": 1, "dupvanid": 2}, {"vanid": 5, "dupvanid": None}],
        "phones": [{"contactsphoneid": 1, "vanid": 1, "phone": "111"}, {"contactsphoneid": 2, "vanid": 2, "phone": "222"},
                   {"contactsphoneid": 3, "vanid": 5, "phone": "222"}, {"contactsphoneid": 4, "vanid": 5, "phone": "333"}],
        "addresses": [{"contactsaddressid": 1, "vanid": 2}, {"contactsaddressid": 2, "vanid": 5}],
        "roster": [roster_row("H", 1, "ANN2@x.org"), roster_row("H", 1, "ANN2@x.org"), roster_row("H", 2, ""), roster_row("H", 3, "bob@x.org")],
        "responses": [response("H", "Data Entry", 1, "user9@x.org", []), response("H", "Data Entry", 2, None, [])],
        "participations": [{"id": 1, "user_id": 9, "user__email_address": "ann@x.org"}, {"id": 2, "user_id": 9, "user__email_address": "user9@x.org"},
                           {"id": 3, "user_id": 1, "user__email_address": None}],
        # A failed letter with a mistyped address, its retry, and the letter that followed.
        "dead_letters": [{"letter_id": 1, "email": "ann at x.org"}, {"letter_id": 2, "email": "typo", "delivery_id": 7}, {"letter_id": 3, "email": "bob@x.org"}],
        "retry_deliveries": [{"delivery_id": 7, "letter_id": 1, "email": ""}, {"delivery_id": 8, "letter_id": 3, "email": "bob@x.org"}],
    })
    found = {r["table_name"]: (r["rows_before"], r["rows_erased"]) for r in erase_people(spark, folder, f"{tmp_path}/left").collect()}
    assert found == {
        "optins": (7, 2), "emails": (3, 2), "contacts": (3, 2), "merged_contacts": (2, 1), "phones": (4, 2), "addresses": (2, 1),
        "roster": (4, 2), "responses": (2, 1), "participations": (3, 2), "dead_letters": (3, 2), "retry_deliveries": (2, 1),
    }
    assert {r["value"] for r in spark.read.parquet(f"{tmp_path}/left/optins.parquet").collect()} == {"  ", "bob@x.org", "222", "333"}
    assert all(r["rows_erased"] == 0 for r in erase_people(spark, f"{tmp_path}/left").collect())
