"""The reconciliation as composed DataFrame pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.operators import reconcile as rc
from rollcall.operators.contacts import stage_contacts
from rollcall.operators.frames import counted
from rollcall.session import cut_lineage


def sync_distro(distro: DataFrame, contacts: DataFrame, employees: DataFrame, strict: bool = False,
                has_contacts: bool | None = None, skew_share: float | None = None) -> DataFrame:
    """Insert, enrich, rename, then reactivate/soft-delete the distro roster.

    Each step sees the previous one's result. With no contacts at all the roster is
    returned unchanged. ``strict`` lets only list-0 contacts keep or reactivate rows.
    ``contacts`` should be materialised (staged) because every step reads it;
    ``has_contacts`` skips the emptiness check when the caller already knows.
    ``skew_share`` splits email keys holding that share of a side over tasks.
    """
    if not (has_contacts if has_contacts is not None else not contacts.isEmpty()):
        return distro
    out = rc.reconcile_distro(distro, contacts, employees, strict, skew_share=skew_share)
    return out.select(*rc.roster_columns(out))


def sync_team(team: DataFrame, contacts: DataFrame, strict: bool = False, has_contacts: bool | None = None,
              skew_share: float | None = None, copies: str | None = None) -> DataFrame:
    """Insert new list-1 contacts with initials, then soft-delete absent members.

    With no contacts at all the roster is returned unchanged; with contacts of list
    0 only, every in-scope active member is absent. ``strict`` inserts a newcomer
    once however many rows share its initials. With ``copies``, a newcomer's copies stay one
    row and the column of that name says how many there are (``frames.repeat_rows`` makes them).
    """
    if not (has_contacts if has_contacts is not None else not contacts.isEmpty()):
        return counted(team, copies) if copies else team
    out = rc.reconcile_team(team, contacts, strict, skew_share=skew_share, copies=copies)
    return out.select(*rc.roster_columns(out))


def sync_rosters(entries: DataFrame, distro: DataFrame, team: DataFrame, employees: DataFrame,
                 strict: bool = False, skew_share: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage the export's contacts once and reconcile both rosters from them.

    The staged batch is a reliable checkpoint in the session's checkpoint folder,
    read by every step of both rosters. If the export yields no contacts, both
    rosters come back unchanged. If only one list is empty, its roster is still
    reconciled, so every in-scope member of that roster becomes absent: the guard
    covers the whole batch, not each list.
    """
    contacts = cut_lineage(stage_contacts(entries))
    present = not contacts.isEmpty()
    return (
        sync_distro(distro, contacts, employees, strict, present, skew_share),
        sync_team(team, contacts, strict, present, skew_share),
    )
