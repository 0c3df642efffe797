"""Reports on movies, genres, audiences and activity over time.

Unless stated otherwise, reports count votes: ratings from 1 to 5, without deduplication.
"""
