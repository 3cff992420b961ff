"""Lazy DataFrame -> DataFrame operators: games, features, standings, records, timelines, models, players."""
