import hashlib

from candlewick import schemas
from candlewick.operators import as_of, dimension
from tests.builders import (
    make_bars_df,
    day,
    make_df,
    make_profile,
    make_company_version,
)
from tests.support import assert_rows_equal

SCD_COLUMNS = ("symbol", "sector", "effective_from", "effective_to", "is_current")


def create_standardized_profiles(spark, *rows, **options):
    return dimension.standardize_profiles(
        make_df(spark, schemas.RAW_PROFILE_SCHEMA, rows), **options
    )


def versions(spark, *rows):
    return make_df(spark, schemas.COMPANY_VERSION_SCHEMA, rows)


def compute_record_hashes(spark, *attributes, **options):
    rows = [
        make_profile("A", day_offset, **values)
        for day_offset, values in enumerate(attributes)
    ]
    sorted_profiles = create_standardized_profiles(spark, *rows, **options).orderBy(
        "snapshot_date"
    )
    return [row.record_hash for row in sorted_profiles.collect()]


def test_only_tracked_attributes_change_record_hash(spark):
    acme = {"shortName": "Acmé", "sector": "Energy", "marketCap": 1}
    base_hash, new_market_cap_hash, new_sector_hash = compute_record_hashes(
        spark, acme, acme | {"marketCap": 2}, acme | {"sector": ""}
    )
    assert (
        base_hash
        == new_market_cap_hash
        == hashlib.md5("Acmé|Energy||||".encode()).hexdigest()
    )
    assert new_sector_hash != base_hash


def test_strict_record_hash_avoids_delimiter_and_null_collisions(spark):
    colliding_profiles = [
        {"shortName": "a|b", "sector": "c"},
        {"shortName": "a", "sector": "b|c"},
        {"shortName": "a", "sector": "b|c", "industry": ""},
    ]
    strict_hash = dimension.record_hash(strict=True)
    assert len(set(compute_record_hashes(spark, *colliding_profiles))) == 1
    assert (
        len(
            set(
                compute_record_hashes(
                    spark, *colliding_profiles, fingerprint=strict_hash
                )
            )
        )
        == 3
    )


def test_scd2_merge_adds_versions_only_for_new_or_changed_records(spark):
    existing = versions(
        spark,
        make_company_version("SAME", 0, sector="Old"),
        make_company_version("MOVED", 0, sector="Old"),
        make_company_version("MOVED_TODAY", 9, sector="Old"),
        make_company_version("ABSENT", 0, sector="Old"),
        make_company_version("RELISTED", 0, 5, sector="Old"),
    )
    updates = [
        make_profile(name, 9, sector="New")
        for name in ("MOVED", "MOVED_TODAY", "RELISTED")
    ]
    incoming = create_standardized_profiles(
        spark, make_profile("SAME", 9, sector="Old", marketCap=5), *updates
    )
    merged = dimension.merge_versions(existing, incoming, day(9)).checkpoint()
    assert_rows_equal(
        merged.select(*SCD_COLUMNS),
        [
            ("SAME", "Old", day(0), None, True),
            ("MOVED", "Old", day(0), day(9), False),
            ("MOVED", "New", day(9), None, True),
            ("MOVED_TODAY", "New", day(9), None, True),
            ("ABSENT", "Old", day(0), None, True),
            ("RELISTED", "Old", day(0), day(5), False),
            ("RELISTED", "New", day(9), None, True),
        ],
    )
    assert_rows_equal(dimension.merge_versions(merged, incoming, day(10)), merged)


def test_reverting_to_earlier_values_creates_new_version(spark):
    sectors = ["Old", "Old", "New", "Old"]
    snapshots = create_standardized_profiles(
        spark, *[make_profile("A", n, sector=name) for n, name in enumerate(sectors)]
    )
    rebuilt = dimension.rebuild_versions(snapshots)
    assert_rows_equal(
        rebuilt.select(*SCD_COLUMNS),
        [
            ("A", "Old", day(0), day(2), False),
            ("A", "New", day(2), day(3), False),
            ("A", "Old", day(3), None, True),
        ],
    )
    assert_rows_equal(dimension.audit_versions(rebuilt), [])


def test_refresh_does_not_overwrite_attributes_with_nulls(spark):
    existing = versions(
        spark,
        make_company_version("A", 0, 5, city="Old"),
        make_company_version("A", 5, website="kept"),
    )
    snapshots = create_standardized_profiles(
        spark,
        make_profile("A", 6, city="Oslo", marketCap=1),
        make_profile("A", 7, city=""),
    )
    refreshed = dimension.refresh_untracked_attributes(existing, snapshots)
    assert_rows_equal(
        refreshed.select("city", "market_cap", "website", "was_refreshed"),
        [("Old", None, None, False), ("", 1, "kept", True)],
    )


def test_audit_reports_each_scd2_violation(spark):
    intervals_by_issue = {
        "NO_CURRENT": [(0, 5)],
        "OVERLAP": [(0, 6), (5, None)],
        "GAP": [(0, 4), (5, None)],
        "EMPTY_INTERVAL": [(2, 2), (5, None)],
        "MANY_CURRENT": [(0, None), (0, None)],
    }
    rows = [
        make_company_version(issue, *interval)
        for issue, intervals in intervals_by_issue.items()
        for interval in intervals
    ]
    rows += [
        make_company_version("STALE_HASH", 0, record_hash="0"),
        make_company_version("SOUND", 0, 5),
        make_company_version("SOUND", 5),
    ]
    rows += [make_company_version("FLAG_MISMATCH", 0, 5, is_current=True)]
    expected = [
        (issue, issue) for issue in (*intervals_by_issue, "STALE_HASH", "FLAG_MISMATCH")
    ]
    issues = dimension.audit_versions(versions(spark, *rows)).select("symbol", "issue")
    assert_rows_equal(issues, [*expected, ("MANY_CURRENT", "OVERLAP")])


def test_point_in_time_join_matches_at_most_one_effective_version_per_bar(spark):
    company_versions = versions(
        spark,
        make_company_version("A", 1, 6, sector="Outer"),
        make_company_version("A", 2, 4, sector="Inner"),
        make_company_version("A", 2, 3, sector="Tied"),
        make_company_version("A", 4, 4, sector="Empty"),
        make_company_version("A", 7, sector="Open"),
        make_company_version("A", 7, sector="Open"),
    )
    joined = as_of.with_point_in_time_attributes(
        make_bars_df(spark, {"A": [1] * 9}), company_versions, ["sector"]
    )
    expected_sectors = [
        None,
        "Outer",
        "Tied",
        "Inner",
        "Outer",
        "Outer",
        None,
        "Open",
        "Open",
    ]
    assert_rows_equal(
        joined.select("trade_date", "sector"), zip(map(day, range(9)), expected_sectors)
    )
