"""Star-schema queries agree with independent SQL statements over the same tables."""

import pytest

from tablewright.plans import star
from tests.support import assert_same_rows, duck

CASES = {
    "dim_songs_first": (star.dim_songs_first_job, star.DIM_SONGS_FIRST_SQL),
    "dim_songs_distinct": (star.dim_songs_distinct_job, star.DIM_SONGS_DISTINCT_SQL),
    "dim_artists_first": (star.dim_artists_first_job, star.DIM_ARTISTS_FIRST_SQL),
    "dim_artists_distinct": (star.dim_artists_distinct_job, star.DIM_ARTISTS_DISTINCT_SQL),
    "dim_users_distinct": (star.dim_users_distinct_job, star.DIM_USERS_DISTINCT_SQL),
    "dim_users_current": (star.dim_users_current_job, star.DIM_USERS_CURRENT_SQL),
    "dim_time_keyed": (star.dim_time_keyed_job, star.DIM_TIME_KEYED_SQL),
    "dim_time_all_events": (star.dim_time_all_events_job, star.DIM_TIME_ALL_EVENTS_SQL),
    "dim_time_lake": (star.dim_time_lake_job, star.DIM_TIME_LAKE_SQL),
    "dim_time_refresh": (star.dim_time_refresh_job, star.DIM_TIME_REFRESH_SQL),
    "stage_events_warehouse": (star.stage_events_warehouse_job, star.STAGE_EVENTS_WAREHOUSE_SQL),
    "stage_events_refresh": (star.stage_events_refresh_job, star.STAGE_EVENTS_REFRESH_SQL),
    "stage_songs": (star.stage_songs_job, star.STAGE_SONGS_SQL),
    "fact_plays_keyed": (star.fact_plays_keyed_job, star.FACT_PLAYS_KEYED_SQL),
    "fact_plays_refresh": (star.fact_plays_refresh_job, star.FACT_PLAYS_REFRESH_SQL),
    "matched_plays": (star.matched_plays_job, star.MATCHED_PLAYS_SQL),
    "top_songs_by_plays": (star.top_songs_by_plays_job, star.TOP_SONGS_BY_PLAYS_SQL),
    "artist_song_listing": (star.artist_song_listing_job, star.ARTIST_SONG_LISTING_SQL),
    "top_artists_by_titles": (star.top_artists_by_titles_job, star.TOP_ARTISTS_BY_TITLES_SQL),
    "titles_by_artist": (star.titles_by_artist_job, star.TITLES_BY_ARTIST_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = data_dir / scale
    assert_same_rows(job(spark, str(root)), duck(root), sql)
