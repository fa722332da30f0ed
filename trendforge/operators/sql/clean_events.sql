SELECT event_id, event_type, actor_login, repo_name, "language", stars, forks, topics,
       created_at, event_year, source_file
FROM clean_events
