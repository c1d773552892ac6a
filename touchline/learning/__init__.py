"""Spark ML jobs over the player table: position and value models, role clusters."""
