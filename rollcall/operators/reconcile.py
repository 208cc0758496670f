"""Reconciliation steps between a contact batch and the two roster tables.

Distro roster (list 0) rules, any one is enough:
  N1  contact first and last names equal the row's
  N2  contact first name equals the row's and its maiden name the row's last name
  N3  emails equal
Team roster (list 1) rules:
  T1  emails equal
  T2  the row's full name equals F(first, last) of the contact
  T3  the row's full name equals F(first, maiden) of the contact
F joins two parts with one space, NULL as empty. Text equality ignores case and
trailing spaces; NULL equals nothing. Stored values are never normalised.

Each step is a pure DataFrame -> DataFrame function. Every join is an equi-join on
comparison keys against a right side reduced to distinct keys (or one row per key),
so no step fans out roster rows except the documented initials insert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import full_name, initials, initials2, lookup_name, match_key
from rollcall.operators.frames import counted, repeat_rows
from rollcall.operators.matching import anti_any, find_hot_keys, in_key_set, lookup_join, text_rule, union_keys

# Teams whose members are soft-deleted when they leave list 1.
TEAM_SCOPE = ("CDA", "DART", "DART/CARP", "Audit", "PFA", "CARP", "CAT")
# Values written for a new team member.
NEW_TEAM, NEW_POSITION, ACTIVE_STATUS, INACTIVE_STATUS = "CAT", "Member", "Active", "InActive"

DISTRO_VALUE_COLUMNS = ["email", "first_name", "maiden_name", "last_name", "phone"]


def _list(contacts: DataFrame, tag: int) -> Column:
    return F.col("table_type") == tag


def _k(c, cs=False) -> Column:
    return match_key(c, cs)


def hot_emails(df: DataFrame, share: float | None, cs: bool = False) -> list | None:
    """Email comparison keys holding at least ``share`` of ``df`` (None: no split)."""
    return find_hot_keys(df, _k("email", cs), share) if share else None


# ----------------------------------------------------------------------------- distro


def distro_insert_rules(cs: bool = False, hot=None):
    """N1, N2, N3 with the contact on the left and roster rows on the right."""
    return [
        text_rule("n1", [("first_name", "first_name"), ("last_name", "last_name")], case_sensitive=cs),
        text_rule("n2", [("first_name", "first_name"), ("maiden_name", "last_name")], case_sensitive=cs),
        text_rule("n3", [("email", "email")], case_sensitive=cs, hot=hot),
    ]


def missing_contacts(distro: DataFrame, contacts: DataFrame, cs: bool = False,
                     skew_share: float | None = None) -> DataFrame:
    """List-0 contacts, duplicates kept, that no roster row (any active value) matches.

    With ``skew_share``, contact emails holding that share of the list are split
    over tasks in the email rule.
    """
    people = contacts.where(_list(contacts, 0))
    return anti_any(people, distro, distro_insert_rules(cs, hot_emails(people, skew_share, cs)))


def insert_missing(distro: DataFrame, contacts: DataFrame, cs: bool = False) -> DataFrame:
    """Append each missing list-0 contact as an active row with no id or employee id.

    Columns of the roster that the contact lacks are NULL on the new rows.
    """
    new_rows = missing_contacts(distro, contacts, cs).select(
        F.lit(None).cast("bigint").alias("distro_id"),
        F.lit(1).alias("active"),
        *DISTRO_VALUE_COLUMNS,
        F.lit(None).cast("bigint").alias("employee_id"),
    )
    return distro.unionByName(new_rows, allowMissingColumns=True)


def employee_lookup(employees: DataFrame, cs: bool = False) -> DataFrame:
    """One row per name key: the smallest employee id and how many ids share the key.

    Grouping aggregates partially before the shuffle, so a common name is one row.
    """
    return (
        employees.where(F.col("name").isNotNull())
        .groupBy(_k("name", cs).alias("name_key"))
        .agg(F.min("employee_id").alias("employee_id"), F.count_distinct("employee_id").alias("ids"))
    )


def enrich_from_lookup(distro: DataFrame, employees: DataFrame, cs: bool = False) -> DataFrame:
    """Set employee_id from the employee whose name equals the row's lookup name.

    The lookup name is first + ' ' + (maiden name if not NULL, else last name). The
    smallest matching id wins and replaces any old value; unmatched rows keep theirs.
    Rows of every active value are enriched.
    """
    lookup = employee_lookup(employees, cs).select(
        F.col("name_key").alias("_emp_key"), F.col("employee_id").alias("_emp_id")
    )
    joined = lookup_join(
        distro, [_k(lookup_name("first_name", "maiden_name", "last_name"), cs)], lookup, ["_emp_key"]
    )
    return joined.withColumn(
        "employee_id",
        F.when(F.col("_emp_key").isNotNull(), F.col("_emp_id")).otherwise(F.col("employee_id")),
    ).drop("_emp_key", "_emp_id")


def rename_targets(contacts: DataFrame, cs: bool = False) -> DataFrame:
    """Per (first name key, maiden name key) of list-0 contacts: the smallest pair
    (maiden_name, last_name) in code point order, NULL first."""
    return (
        contacts.where(_list(contacts, 0))
        .select(
            _k("first_name", cs).alias("_rn_f"),
            _k("maiden_name", cs).alias("_rn_m"),
            F.struct("maiden_name", "last_name").alias("_pair"),
        )
        .where(F.col("_rn_f").isNotNull() & F.col("_rn_m").isNotNull())
        .groupBy("_rn_f", "_rn_m")
        .agg(F.min("_pair").alias("_pair"))
    )


def apply_renames(distro: DataFrame, contacts: DataFrame, cs: bool = False) -> DataFrame:
    """Active rows matching a list-0 contact under N2 take its maiden and last name."""
    targets = rename_targets(contacts, cs)
    joined = lookup_join(
        distro, [_k("first_name", cs), _k("last_name", cs)], targets, ["_rn_f", "_rn_m"]
    )
    hit = (F.col("active") == 1) & F.col("_pair").isNotNull()
    return joined.withColumns(
        {
            "maiden_name": F.when(hit, F.col("_pair.maiden_name")).otherwise(F.col("maiden_name")),
            "last_name": F.when(hit, F.col("_pair.last_name")).otherwise(F.col("last_name")),
        }
    ).drop("_rn_f", "_rn_m", "_pair")


def _presence_sets(contacts: DataFrame, strict: bool, cs: bool):
    """Key sets that decide whether a roster row is present.

    names: (first, last) of list-0 contacts (N1) and (first, maiden) of contacts (N2),
    both compared with the row's (first, last), so one set answers "N1 or N2".
    emails: email keys of contacts (N3). By default N2 and N3 accept contacts of
    either list, as the job's unparenthesised OR does; strict mode uses list 0 only.
    """
    in_list0 = _list(contacts, 0)
    n2_scope = in_list0 if strict else None
    names = union_keys(
        [
            (contacts, [_k("first_name", cs), _k("last_name", cs)], in_list0),
            (contacts, [_k("first_name", cs), _k("maiden_name", cs)], n2_scope),
        ],
        ["_nk_f", "_nk_l"],
    )
    emails = union_keys([(contacts, [_k("email", cs)], n2_scope)], ["_ek"])
    return names, emails


def presence_flags(distro: DataFrame, contacts: DataFrame, strict: bool = False, cs: bool = False,
                   flag: str = "present") -> DataFrame:
    """Add boolean ``flag``: some contact matches the row (see ``_presence_sets``)."""
    names, emails = _presence_sets(contacts, strict, cs)
    out = in_key_set(distro, names, [_k("first_name", cs), _k("last_name", cs)], "_p_names")
    out = in_key_set(out, emails, [_k("email", cs)], "_p_email")
    return out.withColumn(flag, F.col("_p_names") | F.col("_p_email")).drop("_p_names", "_p_email")


def apply_activity(present: Column) -> Column:
    """0 and present becomes 1; 1 and absent becomes 0; any other value stays."""
    return (
        F.when((F.col("active") == 0) & present, F.lit(1))
        .when((F.col("active") == 1) & ~present, F.lit(0))
        .otherwise(F.col("active"))
    )


def reactivate_present(distro: DataFrame, contacts: DataFrame, strict: bool = False, cs: bool = False) -> DataFrame:
    """Set active from 0 to 1 on rows some contact matches; other rows unchanged."""
    flagged = presence_flags(distro, contacts, strict, cs, "_present")
    return flagged.withColumn(
        "active", F.when((F.col("active") == 0) & F.col("_present"), F.lit(1)).otherwise(F.col("active"))
    ).drop("_present")


def deactivate_absent(distro: DataFrame, contacts: DataFrame, strict: bool = False, cs: bool = False) -> DataFrame:
    """Set active from 1 to 0 on rows no contact matches; any other value untouched."""
    flagged = presence_flags(distro, contacts, strict, cs, "_present")
    return flagged.withColumn(
        "active", F.when((F.col("active") == 1) & ~F.col("_present"), F.lit(0)).otherwise(F.col("active"))
    ).drop("_present")


def refresh_activity(distro: DataFrame, contacts: DataFrame, strict: bool = False, cs: bool = False) -> DataFrame:
    """Reactivate present rows and soft-delete absent ones, sharing one presence test."""
    flagged = presence_flags(distro, contacts, strict, cs, "_present")
    return flagged.withColumn("active", apply_activity(F.col("_present"))).drop("_present")


def reconcile_distro(distro: DataFrame, contacts: DataFrame, employees: DataFrame,
                     strict: bool = False, cs: bool = False, skew_share: float | None = None) -> DataFrame:
    """All distro steps in order (insert, enrich, rename, reactivate/soft-delete).

    Returns the new roster plus ``_inserted`` and the previous values of the columns
    a step may change (``_old_active``, ``_old_maiden_name``, ``_old_last_name``,
    ``_old_employee_id``), so change sets need no second join on the id.

    The rename and the N1/N2 presence test both compare the row's (first, last) keys,
    so they share one join: the right side holds, per key, the N1/N2 hit, the rename
    target and whether the renamed row would still be a N1/N2 hit. That last flag is
    computed on the contact side, which is far smaller than the roster. The roster
    therefore goes through three shuffles: employee lookup, names, email.

    With ``skew_share``, email keys holding that share of the roster (or of the
    contacts, for the insert) are split over tasks in the email joins.
    """
    base = distro.withColumns(
        {
            "_inserted": F.lit(False),
            "_old_active": F.col("active"),
            "_old_maiden_name": F.col("maiden_name"),
            "_old_last_name": F.col("last_name"),
            "_old_employee_id": F.col("employee_id"),
        }
    )
    new_rows = missing_contacts(distro, contacts, cs, skew_share).select(
        F.lit(None).cast("bigint").alias("distro_id"),
        F.lit(1).alias("active"),
        *DISTRO_VALUE_COLUMNS,
        F.lit(None).cast("bigint").alias("employee_id"),
        F.lit(True).alias("_inserted"),
    )
    roster = base.unionByName(new_rows, allowMissingColumns=True)
    roster = enrich_from_lookup(roster, employees, cs)

    names, emails = _presence_sets(contacts, strict, cs)
    targets = rename_targets(contacts, cs)
    # Would a renamed row, now (first, target last), still be a N1/N2 hit?
    targets = in_key_set(
        targets, names, [F.col("_rn_f"), _k(F.col("_pair.last_name"), cs)], "_post_hit"
    )
    name_side = (
        names.withColumn("_pre_hit", F.lit(True))
        .join(
            targets.withColumnsRenamed({"_rn_f": "_nk_f", "_rn_m": "_nk_l"}),
            ["_nk_f", "_nk_l"],
            "full",
        )
    )
    joined = lookup_join(roster, [_k("first_name", cs), _k("last_name", cs)], name_side, ["_nk_f", "_nk_l"])
    renamed = (F.col("active") == 1) & F.col("_pair").isNotNull()
    joined = joined.withColumns(
        {
            "maiden_name": F.when(renamed, F.col("_pair.maiden_name")).otherwise(F.col("maiden_name")),
            "last_name": F.when(renamed, F.col("_pair.last_name")).otherwise(F.col("last_name")),
            "_n12": F.when(renamed, F.coalesce(F.col("_post_hit"), F.lit(False))).otherwise(
                F.coalesce(F.col("_pre_hit"), F.lit(False))
            ),
        }
    ).drop("_nk_f", "_nk_l", "_pre_hit", "_pair", "_post_hit")
    flagged = in_key_set(joined, emails, [_k("email", cs)], "_n3", hot_emails(distro, skew_share, cs))
    return flagged.withColumn("active", apply_activity(F.col("_n12") | F.col("_n3"))).drop("_n12", "_n3")


def roster_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


# ------------------------------------------------------------------------------- team


def team_rules(cs: bool = False, hot=None):
    """T1, T2, T3 with the contact on the left and team rows on the right."""
    return [
        text_rule("t1", [("email", "email")], case_sensitive=cs, hot=hot),
        text_rule("t2", [(full_name("first_name", "last_name"), "full_name")], case_sensitive=cs),
        text_rule("t3", [(full_name("first_name", "maiden_name"), "full_name")], case_sensitive=cs),
    ]


def new_team_contacts(team: DataFrame, contacts: DataFrame, cs: bool = False,
                      skew_share: float | None = None) -> DataFrame:
    """List-1 contacts, duplicates kept, matching no team row of any team or status."""
    people = contacts.where(_list(contacts, 1))
    return anti_any(people, team, team_rules(cs, hot_emails(people, skew_share, cs)))


def initials_taken(team: DataFrame, cs: bool = False, copies: str | None = None) -> DataFrame:
    """Existing rows per initials key (rows with any id, NULL ids included).

    ``copies`` names a column that says how often each row counts.
    """
    return (
        team.where(F.col("initials").isNotNull())
        .groupBy(_k("initials", cs).alias("_ini_key"))
        .agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("_ini_rows"))
    )


def with_collisions(team: DataFrame, people: DataFrame, cs: bool = False, copies: str | None = None) -> DataFrame:
    """Add ``initials2`` and ``colliding_rows``: team rows whose initials equal it.

    ``copies`` as in ``initials_taken``.
    """
    keyed = people.withColumn("initials2", initials2("first_name", "last_name"))
    joined = lookup_join(keyed, [_k(F.col("initials2"), cs)], initials_taken(team, cs, copies), ["_ini_key"])
    return joined.withColumn("colliding_rows", F.coalesce(F.col("_ini_rows"), F.lit(0))).drop(
        "_ini_key", "_ini_rows"
    )


def team_inserts(team: DataFrame, contacts: DataFrame, strict: bool = False, cs: bool = False,
                 skew_share: float | None = None, copies: str | None = None) -> DataFrame:
    """Rows to insert for new list-1 contacts.

    Initials are two letters, or first letter plus two of the last name when some
    existing row has the two-letter form. By default a contact is inserted once per
    such colliding row, as the job's join on initials does; strict inserts it once.
    These copies can be far more than all rows read. With ``copies``, a contact stays one
    row and the column of that name says how often it is inserted; ``team`` then has this
    column too.
    """
    people = with_collisions(team, new_team_contacts(team, contacts, cs, skew_share), cs, copies)
    times = F.lit(1) if strict else F.greatest(F.col("colliding_rows"), F.lit(1))
    new_rows = people.select(
        F.lit(None).cast("bigint").alias("cat_id"),
        F.lit(NEW_TEAM).alias("team"),
        F.lit(NEW_POSITION).alias("position"),
        full_name("first_name", "last_name").alias("full_name"),
        initials("first_name", "last_name", F.col("colliding_rows") > 0).alias("initials"),
        F.lit(ACTIVE_STATUS).alias("status"),
        "phone",
        "email",
        times.cast("bigint").alias(copies or "_copies"),
    )
    if copies:
        return new_rows
    return new_rows.drop("_copies") if strict else repeat_rows(new_rows, "_copies")


def insert_with_initials(team: DataFrame, contacts: DataFrame, strict: bool = False, cs: bool = False) -> DataFrame:
    """The team roster plus the rows ``team_inserts`` adds for new list-1 contacts.

    Inserted rows have a NULL cat_id until ids are assigned.
    """
    return team.unionByName(team_inserts(team, contacts, strict, cs), allowMissingColumns=True)


def team_presence(team: DataFrame, contacts: DataFrame, cs: bool = False, flag: str = "present",
                  skew_share: float | None = None) -> DataFrame:
    """Add boolean ``flag``: some list-1 contact matches the row under T1, T2 or T3."""
    in_list1 = _list(contacts, 1)
    names = union_keys(
        [
            (contacts, [_k(full_name("first_name", "last_name"), cs)], in_list1),
            (contacts, [_k(full_name("first_name", "maiden_name"), cs)], in_list1),
        ],
        ["_tn"],
    )
    emails = union_keys([(contacts, [_k("email", cs)], in_list1)], ["_te"])
    out = in_key_set(team, names, [_k("full_name", cs)], "_t_names")
    out = in_key_set(out, emails, [_k("email", cs)], "_t_email", hot_emails(team, skew_share, cs))
    return out.withColumn(flag, F.col("_t_names") | F.col("_t_email")).drop("_t_names", "_t_email")


def deactivate_status(present: Column, scope=TEAM_SCOPE, cs: bool = False) -> Column:
    """'Active' rows of an in-scope team that are absent become 'InActive'."""
    active = _k("status", cs) == _k(F.lit(ACTIVE_STATUS), cs)
    in_scope = _k("team", cs).isin([s if cs else s.lower() for s in scope])
    return F.when(active & in_scope & ~present, F.lit(INACTIVE_STATUS)).otherwise(F.col("status"))


def deactivate_in_scope(team: DataFrame, contacts: DataFrame, scope=TEAM_SCOPE, cs: bool = False) -> DataFrame:
    """Soft-delete in-scope active team rows that no list-1 contact matches."""
    flagged = team_presence(team, contacts, cs, "_present")
    return flagged.withColumn("status", deactivate_status(F.col("_present"), scope, cs)).drop("_present")


def reconcile_team(team: DataFrame, contacts: DataFrame, strict: bool = False, scope=TEAM_SCOPE,
                   cs: bool = False, skew_share: float | None = None, copies: str | None = None) -> DataFrame:
    """Insert new list-1 contacts, then soft-delete absent in-scope members.

    Returns the new roster plus ``_inserted`` and ``_old_status``. Inserted rows are
    never deactivated: each one's full name is F(first, last) of a list-1 contact of
    the batch, so T2 always finds that contact; the presence join therefore runs over
    the stored rows only, not over the (possibly fanned-out) inserts.

    With ``copies``, the inserts are not fanned out: the column of that name says how often
    each row of the new roster occurs (and each row of ``team``, if it has the column).
    """
    team = counted(team, copies) if copies else team
    flagged = team_presence(team, contacts, cs, "_present", skew_share)
    kept = flagged.withColumns(
        {
            "_inserted": F.lit(False),
            "_old_status": F.col("status"),
            "status": deactivate_status(F.col("_present"), scope, cs),
        }
    ).drop("_present")
    new_rows = team_inserts(team, contacts, strict, cs, skew_share, copies).withColumns(
        {"_inserted": F.lit(True), "_old_status": F.lit(None).cast("string")}
    )
    return kept.unionByName(new_rows, allowMissingColumns=True)


def changed(cols_new_old) -> Column:
    """True when any (new, old) pair differs, NULL equal to NULL."""
    return reduce(lambda a, b: a | b, [~n.eqNullSafe(o) for n, o in cols_new_old])
