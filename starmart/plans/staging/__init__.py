"""Staging layer: parse feed files into clean, typed rows."""
