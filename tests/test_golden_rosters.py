"""Hand-derived roster cases: one row per behaviour of the reconciliation.

All names, addresses and numbers are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from rollcall.operators.contacts import stage_contacts
from rollcall.operators.pipelines import sync_distro, sync_team
from rollcall.sources import schemas

P = " 555-0100 "

MEMBERS = [
    ("EX", "strategic", "ann.lee@example.com", "Ann", "Ann Lee", "Lee"),
    ("EX", "strategic", "bea.cole@example.com", "Bea", "Bea (Ray) Cole", "Cole"),
    ("EX", "strategic", "cy.dunn@example.com", "Cy", "Cy Dunn", "Dunn"),
    ("EX", "strategic", "di.eng@example.com", "Di", "Di Eng", "Eng"),
    ("EX", "strategic", "eve.fox@example.com", "Eve", "Eve (Gil) Fox", "Fox"),
    ("EX", "CostAssurance", "gus.hart@example.com", "Gus", "Gus Hart", "Hart"),
    ("EX", "CostAssurance", "ida.jay@example.com", "Ida", "Ida Jay", "Jay"),
    ("EX", "CostAssurance", "kim.lowe@example.com", "Kim", "Kim Lowe", "Lowe"),
    ("EX", "CostAssurance", "max.nash@example.com", "Max", "Max Nash", "Nash"),
    ("EX", "CostAssurance", "oli.park@example.com", "Oli", "Oli Ray Park", "Park"),
    ("EX", "CostAssurance", "pat.quin@example.com", "Pat", "Pat Quin", "Quin"),
    ("EX", "Strategic", "fay.orr@example.com", "Fay", "Fay Orr", "Orr"),
    ("SMTP", "strategic", "hal.ivy@example.com", "Hal", "Hal Ivy", "Ivy"),
]

DISTRO = [
    (1, 1, "ann.lee@example.com", "ANN", None, "LEE", None, None),
    (2, 1, "BEA.RAY@EXAMPLE.COM", "Bea", None, "Ray", None, None),
    (3, 0, "DI.ENG@EXAMPLE.COM", "Di", None, "Eng", None, 900),
    (4, 0, "EVE.GIL@EXAMPLE.COM", "Eve", None, "Gil", None, None),
    (5, 1, "FAY.ORR@EXAMPLE.COM", "Fay", None, "Orr", None, None),
    (6, 0, "GUS.HART@EXAMPLE.COM", "Gus", None, "Hart", None, None),
    (7, None, "HAL.IVY@EXAMPLE.COM", "Hal", None, "Ivy", None, None),
]

EMPLOYEES = [(101, "Ann Lee"), (102, "Bea Ray"), (103, "Cy Dunn"), (113, "Cy Dunn"), (104, "Eve Gil"), (105, "Fay Orr")]

TEAM = [
    (1, "CAT", "Member", "Gus Hart", "GH", "Active", None, "GUS.HART@EXAMPLE.COM"),
    (2, "Audit", "Member", "Ian Judd", "IJ", "Active", None, "IAN.JUDD@EXAMPLE.COM"),
    (3, "Finance", "Member", "Ivy Jones", "IJ", "Active", None, "IVY.JONES@EXAMPLE.COM"),
    (4, "CAT", "Member", "Max Nash", "MN", "InActive", None, "MAX.NASH@EXAMPLE.COM"),
    (5, "DART", "Member", "Oli Ray", "OR", "Active", None, "OLI.RAY@EXAMPLE.COM"),
    (6, "PFA", "Member", "Pat", "P", "Active", None, "PAT@EXAMPLE.COM"),
]


@pytest.fixture()
def inputs(spark):
    entries = spark.createDataFrame(
        [(i, t, g, [(e, f, d, la, P)], None) for i, (t, g, e, f, d, la) in enumerate(MEMBERS)],
        schemas.ADDRESS_ENTRIES,
    )
    return (
        stage_contacts(entries).cache(),
        spark.createDataFrame(DISTRO, schemas.DISTRO),
        spark.createDataFrame(EMPLOYEES, schemas.EMPLOYEES),
        spark.createDataFrame(TEAM, schemas.TEAM),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected_distro(strict):
    gus = 0 if strict else 1
    return sorted(
        [
            (1, 1, "ann.lee@example.com", "ANN", None, "LEE", None, 101),
            (2, 1, "BEA.RAY@EXAMPLE.COM", "Bea", "Ray", "Cole", None, 102),
            (None, 1, "CY.DUNN@EXAMPLE.COM", "Cy", None, "Dunn", "5550100", 103),
            (3, 1, "DI.ENG@EXAMPLE.COM", "Di", None, "Eng", None, 900),
            (4, 1, "EVE.GIL@EXAMPLE.COM", "Eve", None, "Gil", None, 104),
            (5, 0, "FAY.ORR@EXAMPLE.COM", "Fay", None, "Orr", None, 105),
            (6, gus, "GUS.HART@EXAMPLE.COM", "Gus", None, "Hart", None, None),
            (7, None, "HAL.IVY@EXAMPLE.COM", "Hal", None, "Ivy", None, None),
        ],
        key=repr,
    )


@pytest.mark.parametrize("strict", [False, True])
def test_distro_one_run(spark, inputs, strict):
    contacts, distro, employees, _ = inputs
    assert rows(sync_distro(distro, contacts, employees, strict)) == expected_distro(strict)


def test_distro_second_and_third_run(spark, inputs):
    contacts, distro, employees, _ = inputs
    first = sync_distro(distro, contacts, employees).cache()
    second = sync_distro(first, contacts, employees).cache()
    changed = set(rows(second)) - set(rows(first))
    assert changed == {(4, 1, "EVE.GIL@EXAMPLE.COM", "Eve", "Gil", "Fox", None, 104)}
    assert rows(sync_distro(second, contacts, employees)) == rows(second)


def expected_team(strict):
    new = [
        (None, "CAT", "Member", "Ida Jay", "IJa", "Active", "5550100", "IDA.JAY@EXAMPLE.COM"),
        (None, "CAT", "Member", "Kim Lowe", "KL", "Active", "5550100", "KIM.LOWE@EXAMPLE.COM"),
    ]
    if not strict:
        new.append(new[0])
    return sorted(
        [
            (1, "CAT", "Member", "Gus Hart", "GH", "Active", None, "GUS.HART@EXAMPLE.COM"),
            (2, "Audit", "Member", "Ian Judd", "IJ", "InActive", None, "IAN.JUDD@EXAMPLE.COM"),
            (3, "Finance", "Member", "Ivy Jones", "IJ", "Active", None, "IVY.JONES@EXAMPLE.COM"),
            (4, "CAT", "Member", "Max Nash", "MN", "InActive", None, "MAX.NASH@EXAMPLE.COM"),
            (5, "DART", "Member", "Oli Ray", "OR", "Active", None, "OLI.RAY@EXAMPLE.COM"),
            (6, "PFA", "Member", "Pat", "P", "Active", None, "PAT@EXAMPLE.COM"),
        ]
        + new,
        key=repr,
    )


@pytest.mark.parametrize("strict", [False, True])
def test_team_one_run(spark, inputs, strict):
    contacts, _, _, team = inputs
    assert rows(sync_team(team, contacts, strict)) == expected_team(strict)


def test_empty_batch_leaves_rosters(spark, inputs):
    contacts, distro, employees, team = inputs
    none = contacts.limit(0)
    assert rows(sync_distro(distro, none, employees)) == rows(distro)
    assert rows(sync_team(team, none)) == rows(team)


def test_one_empty_list_still_reconciled(spark, inputs):
    contacts, distro, employees, team = inputs
    only_list0 = contacts.where(F.col("table_type") == 0)
    out = sync_team(team, only_list0)
    statuses = {r["cat_id"]: r["status"] for r in out.collect()}
    assert statuses[1] == "InActive" and statuses[3] == "Active" and statuses[4] == "InActive"


def test_single_steps_compose_to_sync(spark, inputs):
    from rollcall.operators import reconcile as rc

    contacts, distro, employees, team = inputs
    d = rc.insert_missing(distro, contacts)
    d = rc.enrich_from_lookup(d, employees)
    d = rc.apply_renames(d, contacts)
    d = rc.refresh_activity(d, contacts)
    assert rows(d) == expected_distro(False)
    split = rc.deactivate_absent(rc.reactivate_present(rc.apply_renames(
        rc.enrich_from_lookup(rc.insert_missing(distro, contacts), employees), contacts), contacts), contacts)
    assert rows(split) == expected_distro(False)
    t = rc.deactivate_in_scope(rc.insert_with_initials(team, contacts), contacts)
    assert rows(t) == expected_team(False)


def test_dataframe_level_sync_rosters(spark, inputs):
    from rollcall.operators.pipelines import sync_rosters

    _, distro, employees, team = inputs
    entries = spark.createDataFrame(
        [(i, t, g, [(e, f, d, la, P)], None) for i, (t, g, e, f, d, la) in enumerate(MEMBERS)],
        schemas.ADDRESS_ENTRIES,
    )
    new_distro, new_team = sync_rosters(entries, distro, team, employees, strict=True)
    assert rows(new_distro) == expected_distro(True)
    assert rows(new_team) == expected_team(True)
