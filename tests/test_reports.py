"""Test reports on small inputs against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from tablesync.functions.times import instant
from tablesync.queries import checks, comparisons, histories, transfers
from tests.awkward_data import spellings
from tests.documents import auth_token, backup, content, ref, time, upload, user
from tests.support import collect_rows

JUNE, JULY, AUGUST, SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER = (
    f"2021-{month:02d}-01" for month in range(6, 13)
)
LEGACY, BASE58, CANONICAL = spellings(1)


@pytest.fixture
def run(spark, source_of):
    return lambda query, **tables: collect_rows(
        query(spark, source_of(**tables).folder)
    )


def with_timestamps(day: str = JULY, **values) -> dict:
    return {"inserted_at": instant(day), "updated_at": instant(day), **values}


def stored_upload(
    row_id: int, owner: int = 1, cid: str = "c", day: str = JULY, **values
) -> dict:
    return with_timestamps(
        day,
        id=row_id,
        user_id=owner,
        content_cid=cid,
        source_cid=cid,
        type="Blob",
        **values,
    )


def test_reference_audit_assigns_exactly_one_state_per_reference(run):
    uploads = [
        upload(1, JULY),
        upload(2, JULY),
        upload(3, JULY, owner=2),
        upload(4, JULY, owner=3),
    ]
    uploads += [
        upload(5, JULY, user=None),
        upload(6, JULY, user={"value": {"id": "x"}}),
        upload(7, DECEMBER),
    ]
    report = run(
        checks.reference_audit,
        user_docs=[user(1, JULY, name=None), user(2, DECEMBER)],
        upload_docs=uploads,
    )
    assert {
        ("upload.user", 1, 1, 2, 1, 1),
        ("upload.content", 0, 0, 0, 0, 6),
        ("pin.content", *[0] * 5),
    } < set(report)


def test_dependent_document_is_counted_once_by_shortest_path(run):
    assert run(
        checks.rank_blocking_documents,
        user_docs=[user(1, JULY, email=None)],
        auth_token_docs=[auth_token(2, JULY, owner=1)],
        content_docs=[content(1, JULY, "c")],
        upload_docs=[upload(3, JULY, authToken=ref(2))],
        backup_docs=[backup(4, JULY, 3, None)],
    ) == [("backup", 4, 0, 0, 0), ("user", 1, 2, 3, 2)]


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    names = [None, "", "é📦", "a", "a", "A"]
    profile = run(
        checks.column_profile,
        user_docs=[user(n, JULY, name=name) for n, name in enumerate(names)],
    )
    assert {("user", "name", 6, 1, 4, 1, 2), ("user", "id", 6, 0, 6, None, None)} < set(
        profile
    )
    assert ("pin", "status", 0, 0, 0, 0, None) in profile


def test_schema_drift_counts_fields_by_type_and_ignores_duplicate_rows(run):
    bodies = [
        (1, JULY, '{"attempts":1,"x":{"cid":1}}'),
        (1, AUGUST, '{"attempts":2}'),
        (2, JULY, '{"attempts":"1"}'),
    ]
    bodies += [(3, JULY, '{"cid"'), (4, JULY, "{}"), bodies[0]]
    requests = [
        {"id": n, "_ts": instant(day), "collection_name": "PinRequest", "body": b}
        for n, day, b in bodies
    ]
    july, august = instant(JULY), instant(AUGUST)
    assert [
        row[1:] for row in run(checks.request_schema_drift, request_docs=requests)
    ] == [
        ("", "unreadable", 1, july, july, False),
        ("attempts", "number", 2, july, august, True),
        ("attempts", "string", 1, july, july, True),
        ("x", "object", 1, july, july, False),
    ]


@pytest.mark.parametrize(
    ("other_size", "conflict"), [(0, False), (5, False), (6, True)]
)
def test_cid_encodings_collide_and_only_known_sizes_conflict(run, other_size, conflict):
    sizes = {LEGACY: 5, BASE58: None, CANONICAL: other_size, CANONICAL.upper(): 9}
    assert run(
        checks.cid_collisions,
        stored_content=[
            with_timestamps(cid=cid, dag_size=size) for cid, size in sizes.items()
        ],
        stored_upload=[
            stored_upload(n, cid=cid)
            for n, cid in enumerate([LEGACY, CANONICAL, CANONICAL.upper()])
        ],
    ) == [(CANONICAL, f"{LEGACY},{CANONICAL},{BASE58}", 3, conflict, 2)]


def test_accounts_and_owners_are_grouped_transitively_across_long_chains(run):
    linked_users = [
        user(n, JULY, issuer=f"{n // 2}", github=f"{(n + 1) // 2}", email=None)
        for n in range(300)
    ]
    clusters = run(
        checks.duplicate_account_clusters, user_docs=[*linked_users, user(900, JULY)]
    )
    assert clusters == [*((n, 0, 300) for n in range(300)), (900, 900, 1)]

    uploads = [
        stored_upload(n, owner=n // 2, cid=f"{(n + 1) // 2}") for n in range(600)
    ]
    groups = run(
        checks.independent_migration_groups,
        stored_upload=[*uploads, stored_upload(900, owner=900)],
    )
    assert groups == [*((n, 0, 300, 600, 301) for n in range(300)), (900, 900, 1, 1, 1)]


def test_upload_count_gap_assigns_one_cause_per_unmatched_upload(run):
    uploads = [
        upload(1, JULY),
        upload(2, JULY),
        upload(3, JULY, type=None),
        upload(4, SEPTEMBER),
        upload(5, JULY),
    ]
    assert run(
        comparisons.explain_upload_count_gap,
        content_docs=[content(1, JUNE, "c")],
        upload_docs=[*uploads, upload(6, JULY), upload(8, JUNE)],
        stored_upload=[
            stored_upload(1),
            stored_upload(2, day=NOVEMBER),
            stored_upload(7),
            stored_upload(8),
        ],
        migration_tracker=[{"id": 1, "dump_ended_at": instant(AUGUST)}],
    ) == [
        ("gone_from_source", 1, -1),
        ("ledger_gap", 1, 1),
        ("not_loaded", 2, 2),
        ("outside_counter", 1, -1),
        ("unsound", 1, 1),
        ("updated_after_cutoff", 1, 1),
    ]


def test_merge_preview_counts_changed_nulled_and_filled_values_for_valid_pairs(run):
    pictures = [("a", "b"), ("a", None), (None, "a"), ("a", "a")]
    users = [
        user(n, day, picture=p)
        for n, pair in enumerate(pictures)
        for day, p in zip((JULY, NOVEMBER), pair)
    ]
    users += [
        user(7, JULY),
        user(8, NOVEMBER),
        user(9, JULY),
        user(9, NOVEMBER, picture="a", name=None),
    ]
    preview = run(comparisons.merge_preview, user_docs=users)
    assert {("user", "picture", 5, 3, 1, 1), ("user", "updated_at", 5, 4, 0, 0)} < set(
        preview
    )
    assert ("pin", "status", 0, 0, 0, 0) in preview


def test_reports_unpropagated_change_even_if_only_referenced_content_changed(run):
    assert run(
        comparisons.uncarried_changes,
        user_docs=[
            user(1, JULY),
            user(1, NOVEMBER, name="carried", issuer="new", created=time(JULY)),
        ],
        content_docs=[
            content(1, JULY, LEGACY),
            content(1, NOVEMBER, CANONICAL, created=time(JULY)),
        ],
        upload_docs=[upload(2, JULY)],
    ) == [
        ("upload", 2, "source_cid", instant(JULY)),
        ("user", 1, "issuer", instant(NOVEMBER)),
    ]


def test_user_storage_deduplicates_content_across_cid_encodings(run):
    assert run(
        comparisons.reconcile_user_storage,
        content_docs=[
            content(1, JULY, LEGACY, dagSize=5),
            content(2, JULY, CANONICAL, dagSize=7),
        ],
        upload_docs=[
            upload(1, JULY),
            upload(2, JULY, content_id=2),
            upload(3, JULY, owner=2, deleted=time(AUGUST)),
        ],
        stored_content=[with_timestamps(cid=BASE58, dag_size=7)],
        stored_upload=[
            stored_upload(1, cid=LEGACY),
            stored_upload(3, owner=2, cid="unknown"),
        ],
    ) == [(1, 1, 1, 7, 7, True), (2, 0, 1, 0, 0, False)]


def test_daily_count_differences_accumulate_in_date_order(run):
    assert run(
        comparisons.reconcile_daily_counts,
        upload_docs=[
            upload(1, JULY),
            upload(2, JULY, type=None),
            upload(3, JULY, created=None),
            upload(4, SEPTEMBER),
        ],
        stored_upload=[
            stored_upload(1),
            *(stored_upload(n, day=AUGUST) for n in (5, 6, 7)),
        ],
    ) == [
        ("upload", date(2021, 7, 1), 2, 1, 1, 1),
        ("upload", date(2021, 8, 1), 0, 3, -3, -2),
        ("upload", date(2021, 9, 1), 1, 0, 1, -1),
    ]


def test_locates_mismatched_row_when_row_counts_match(run):
    changed_id = 1234567 * 10**11
    unchanged_id = 1239999 * 10**11
    assert run(
        comparisons.locate_differing_ranges,
        backup_docs=[
            backup(changed_id, JULY, 1, "u"),
            backup(unchanged_id, JULY, 1, "v"),
        ],
        stored_backup=[
            with_timestamps(id=changed_id, upload_id=1, url="u "),
            with_timestamps(id=unchanged_id, upload_id=1, url="v"),
        ],
    ) == [
        (1, 12, 2, 2),
        (2, 123, 2, 2),
        (3, 1234, 1, 1),
        (4, 12345, 1, 1),
        (5, 123456, 1, 1),
        (6, 1234567, 1, 1),
    ]


def test_hard_delete_is_reported_only_if_no_source_version_matches(run):
    assert run(
        comparisons.detect_hard_deletes,
        content_docs=[content(1, JULY, CANONICAL), content(1, AUGUST, None)],
        upload_docs=[upload(1, DECEMBER, type=None)],
        backup_docs=[backup(3, JULY, 2, "u")],
        stored_content=[with_timestamps(cid=LEGACY), with_timestamps(cid="c")],
        stored_upload=[stored_upload(1), stored_upload(2)],
        stored_backup=[with_timestamps(id=3, upload_id=2, url="u")],
    ) == [("content", "c", instant(JULY), 2), ("upload", "2", instant(JULY), 1)]


def test_totals_exclude_rows_at_cutoff_and_do_not_overflow(run):
    max_bigint = 2**63 - 1
    contents = [
        with_timestamps(cid="a"),
        with_timestamps(AUGUST, cid="b", dag_size=max_bigint),
        with_timestamps(OCTOBER, cid="c", dag_size=max_bigint),
    ]
    totals = run(
        comparisons.target_totals,
        stored_content=contents,
        stored_upload=[stored_upload(1, day=AUGUST)],
    )
    assert [row[1:] for row in totals] == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, max_bigint),
        (3, 1, 2 * max_bigint),
    ]


def test_unchanged_counter_keeps_its_timestamp(run):
    users = [
        user(1, JUNE),
        user(2, JULY),
        user(3, JULY),
        user(4, DECEMBER, created=time(OCTOBER)),
    ]
    refreshes = run(
        comparisons.update_metrics,
        user_docs=[*users, user(5, DECEMBER, created=time(JULY))],
    )
    october = instant(OCTOBER)
    january = instant("2022-01-01")
    user_counts = [row[2:] for row in refreshes if row[1] == "users_total_v2"]
    assert user_counts == [
        (2, 2, october),
        (0, 2, october),
        (1, 3, january),
        (0, 3, january),
    ]


def test_rehearsal_subset_includes_all_related_rows_of_sampled_user(run):
    # The SHA-256 digest of "9" starts with 1 (sampled); that of "1" starts with 6 (not sampled).
    subset = run(
        transfers.rehearsal_subset,
        stored_upload=[
            stored_upload(1, owner=9),
            stored_upload(2, owner=9),
            stored_upload(3, owner=1, cid="d"),
        ],
        stored_content=[with_timestamps(cid="c"), with_timestamps(cid="d")],
        stored_backup=[
            with_timestamps(id=4, upload_id=2, url="u"),
            with_timestamps(id=5, upload_id=3, url="v"),
        ],
    )
    assert [row[:2] for row in subset] == [
        ("backup", "4"),
        ("content", "c"),
        ("upload", "1"),
        ("upload", "2"),
    ]


def test_recovers_latest_known_size_not_largest(run):
    sizes = {JULY: 9, AUGUST: 5, SEPTEMBER: None, OCTOBER: 0, DECEMBER: 7}
    versions = [
        content(1, day, LEGACY, dagSize=size) for day, size in sizes.items()
    ] + [content(2, JULY, "unsized")]
    expected = [(1, CANONICAL, 5, instant(AUGUST), instant(SEPTEMBER))]
    assert run(histories.recover_lost_sizes, content_docs=versions * 2) == expected


def test_staleness_check_compares_all_earlier_versions_and_ignores_duplicate_rows(run):
    updated_by_day = {
        JULY: time(SEPTEMBER),
        AUGUST: None,
        SEPTEMBER: None,
        OCTOBER: {"value": "soon"},
        NOVEMBER: None,
    }
    versions = [
        upload(1, day, updated=updated) for day, updated in updated_by_day.items()
    ]
    august = instant(AUGUST)
    september = instant(SEPTEMBER)
    expected = [
        (1, august, august, september, "older"),
        (1, september, september, september, "tie"),
    ]
    assert run(histories.stale_upload_versions, upload_docs=versions * 2) == expected


def test_recurring_status_starts_new_period(run):
    statuses = {JULY: "Queued", AUGUST: "Queued", SEPTEMBER: None, OCTOBER: "Queued"}
    versions = [
        {"id": 1, "_ts": instant(day), "data": {"status": status}}
        for day, status in statuses.items()
    ]
    assert run(histories.pin_status_history, pin_docs=versions * 2) == [
        (1, instant(JULY), instant(SEPTEMBER), "Queued", 2),
        (1, instant(SEPTEMBER), instant(OCTOBER), None, 1),
        (1, instant(OCTOBER), None, "Queued", 1),
    ]
