import pytest

from rollcall.plans import contacts as cj
from rollcall.plans import distro as dj
from tests.compare import assert_same, duck

CASES = [
    (dj.missing_from_distro, dj.MISSING_FROM_DISTRO_SQL),
    (dj.insert_missing_distro, dj.INSERT_MISSING_DISTRO_SQL),
    (dj.enrich_employee_ids, dj.ENRICH_EMPLOYEE_IDS_SQL),
    (dj.employee_id_overwrites, dj.EMPLOYEE_ID_OVERWRITES_SQL),
    (dj.employee_lookup, dj.EMPLOYEE_LOOKUP_SQL),
    (dj.distro_name_keys, dj.DISTRO_NAME_KEYS_SQL),
    (dj.apply_distro_renames, dj.APPLY_DISTRO_RENAMES_SQL),
    (dj.refresh_distro_activity, dj.REFRESH_DISTRO_ACTIVITY_SQL),
    (dj.distro_match_flags, dj.DISTRO_MATCH_FLAGS_SQL),
    (dj.match_rule_coverage, dj.MATCH_RULE_COVERAGE_SQL),
    (dj.duplicate_roster_emails, dj.DUPLICATE_ROSTER_EMAILS_SQL),
    (cj.expand_group_members, cj.EXPAND_GROUP_MEMBERS_SQL),
    (cj.clean_member_fields, cj.CLEAN_MEMBER_FIELDS_SQL),
    (cj.read_directory, cj.READ_DIRECTORY_SQL),
    (cj.group_member_counts, cj.GROUP_MEMBER_COUNTS_SQL),
    (cj.contacts_on_both_lists, cj.CONTACTS_ON_BOTH_LISTS_SQL),
    (cj.duplicate_list_members, cj.DUPLICATE_LIST_MEMBERS_SQL),
    (cj.unmatchable_contacts, cj.UNMATCHABLE_CONTACTS_SQL),
    (cj.stage_contacts, cj.STAGE_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_matches_oracle(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["tables_small", "tables_odd", "tables_mid"])
def test_hot_keys_cover_threshold(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    exact = dict(con.execute(
        "SELECT lower(rtrim(email, ' ')), count(*) / (SELECT count(*) FROM distro_roster)::DOUBLE "
        "FROM distro_roster WHERE email IS NOT NULL GROUP BY 1").fetchall())
    got = {r["email_key"]: r["share"] for r in dj.hot_match_keys(spark, tables).collect()}
    assert all(k in got for k, v in exact.items() if v >= 0.01)
    assert all(exact[k] >= 0.005 and abs(v - exact[k]) <= 0.02 * exact[k] for k, v in got.items())


@pytest.mark.parametrize("which", ["tables_small", "tables_odd", "tables_mid"])
def test_approx_distinct_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    exact = dict(con.execute(cj.STAGED_CONTACTS_SQL + """
        SELECT t, (SELECT count(DISTINCT rtrim(email, ' ')) FROM contacts
                   WHERE table_type = t AND email IS NOT NULL AND email <> '')
        FROM (VALUES (0), (1)) v(t)""").fetchall())
    got = {r["table_type"]: r["distinct_emails"] for r in cj.approx_distinct_list_members(spark, tables).collect()}
    assert set(got) == {0, 1}
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * n
