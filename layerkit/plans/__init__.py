"""Jobs and reports over the feed tables: the song pipeline, layer loads, gates, run-log replay, analytics, profiles and estimates."""
