"""Similarity, recommendation and graph analytics on user-movie ratings."""
