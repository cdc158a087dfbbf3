"""Readers, parsers and writers."""

from reelstats.sources.lines import read_lines
from reelstats.sources.parsing import (
    ParsedLines,
    parse_movie_lines,
    parse_rating_lines,
    parse_timed_rating_lines,
)
from reelstats.sources.sinks import write_json_lines, write_tuple_text
from reelstats.sources.tables import load_table

__all__ = [
    "read_lines",
    "ParsedLines",
    "parse_movie_lines",
    "parse_rating_lines",
    "parse_timed_rating_lines",
    "write_json_lines",
    "write_tuple_text",
    "load_table",
]
