"""The merged tables: what they add up to, and that writing them again changes nothing."""

import os

from sluice.plans import inputs
from sluice.plans.contacts import contact_book, request_facts
from sluice.plans.retention import TIED_BY, expire_contacts
from sluice.sources.tables import read_table


def test_expired_contacts_go_once(spark, data_dir, scratch):
    folder, out = os.path.join(data_dir, "odd"), f"{scratch}/kept"
    gone = expire_contacts(spark, folder, out).collect()
    assert gone and expire_contacts(spark, out, f"{scratch}/again").count() == 0
    for name in TIED_BY:
        before, after, again = (read_table(spark, f, name).count() for f in (folder, out, f"{scratch}/again"))
        assert before > after == again > 0


def test_book_and_facts_add_up(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    checked = inputs.checked(spark, folder)
    assert contact_book(spark, folder).selectExpr("sum(requests)").first()[0] == checked.where("accepted").count()
    out = f"{scratch}/facts"
    first = sorted(map(repr, request_facts(spark, folder, out).collect()))
    months = sorted(d for d in os.listdir(out) if d.startswith("month="))
    again = sorted(map(repr, request_facts(spark, folder, out).collect()))
    assert first == again and len(first) == checked.count()
    assert months == sorted(d for d in os.listdir(out) if d.startswith("month=")) and len(months) > 1
