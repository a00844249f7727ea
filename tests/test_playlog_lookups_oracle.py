"""Play-log and lookup-table queries agree with independent SQL statements."""

import pytest

from tablewright.plans import lookups, playlog
from tests.support import assert_same_rows, duck

CASES = {
    "next_song_events": (playlog.next_song_events_job, playlog.NEXT_SONG_EVENTS_SQL),
    "event_log_typed_scan": (playlog.event_log_typed_scan_job, playlog.EVENT_LOG_TYPED_SCAN_SQL),
    "play_time_conversions": (playlog.play_time_conversions_job, playlog.PLAY_TIME_CONVERSIONS_SQL),
    "play_hash_keys": (playlog.play_hash_keys_job, playlog.PLAY_HASH_KEYS_SQL),
    "session_summary": (playlog.session_summary_job, playlog.SESSION_SUMMARY_SQL),
    "user_level_changes": (playlog.user_level_changes_job, playlog.USER_LEVEL_CHANGES_SQL),
    "daily_active_users_approx": (playlog.daily_active_users_approx_job, playlog.DAILY_ACTIVE_USERS_APPROX_SQL),
    "plays_by_hour_and_level": (playlog.plays_by_hour_and_level_job, playlog.PLAYS_BY_HOUR_AND_LEVEL_SQL),
    "late_event_report": (playlog.late_event_report_job, playlog.LATE_EVENT_REPORT_SQL),
    "catalogue_conflict_report": (playlog.catalogue_conflict_report_job, playlog.CATALOGUE_CONFLICT_REPORT_SQL),
    "song_first_record_per_file": (playlog.song_first_record_per_file_job, playlog.SONG_FIRST_RECORD_PER_FILE_SQL),
    "unmatched_play_report": (playlog.unmatched_play_report_job, playlog.UNMATCHED_PLAY_REPORT_SQL),
    "users_last_write": (playlog.users_last_write_job, playlog.USERS_LAST_WRITE_SQL),
    "users_upsert_level": (playlog.users_upsert_level_job, playlog.USERS_UPSERT_LEVEL_SQL),
    "songs_insert_if_absent": (playlog.songs_insert_if_absent_job, playlog.SONGS_INSERT_IF_ABSENT_SQL),
    "event_csv_scan": (lookups.event_csv_scan_job, lookups.EVENT_CSV_SCAN_SQL),
    "event_extract": (lookups.event_extract_job, lookups.EVENT_EXTRACT_SQL),
    "event_extract_export": (lookups.event_extract_export_job, lookups.EVENT_EXTRACT_EXPORT_SQL),
    "plays_by_session": (lookups.plays_by_session_job, lookups.PLAYS_BY_SESSION_SQL),
    "plays_by_user_session": (lookups.plays_by_user_session_job, lookups.PLAYS_BY_USER_SESSION_SQL),
    "listeners_by_song": (lookups.listeners_by_song_job, lookups.LISTENERS_BY_SONG_SQL),
    "song_at_session_item": (lookups.song_at_session_item_job, lookups.SONG_AT_SESSION_ITEM_SQL),
    "session_playlist": (lookups.session_playlist_job, lookups.SESSION_PLAYLIST_SQL),
    "song_listeners": (lookups.song_listeners_job, lookups.SONG_LISTENERS_SQL),
    "session_lookup_tables_load": (lookups.session_lookup_tables_load_job, lookups.SESSION_LOOKUP_TABLES_LOAD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = data_dir / scale
    assert_same_rows(job(spark, str(root)), duck(root), sql)


def test_session_playlist_is_in_item_order(spark, data_dir):
    rows = lookups.session_playlist_job(spark, str(data_dir / "sf0.01")).collect()
    items = [r.item_in_session for r in rows]
    assert items == sorted(items)
