import pytest

from rollcall.plans import team as tj
from tests.compare import assert_same, duck

CASES = [
    (tj.team_match_flags, tj.TEAM_MATCH_FLAGS_SQL),
    (tj.team_initials, tj.TEAM_INITIALS_SQL),
    (tj.initials_collisions, tj.INITIALS_COLLISIONS_SQL),
    (tj.insert_team_members, tj.INSERT_TEAM_MEMBERS_SQL),
    (tj.insert_team_members_strict, tj.INSERT_TEAM_MEMBERS_STRICT_SQL),
    (tj.deactivate_team_absent, tj.DEACTIVATE_TEAM_ABSENT_SQL),
    (tj.team_returners_blocked, tj.TEAM_RETURNERS_BLOCKED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd", "tables_mid"])
def test_matches_oracle(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)
