"""CLI entry point for the corpus jobs."""

from feedpulse.catalog import get_public_functions
from feedpulse.cli import main
from feedpulse.llm import jobs

main(offered=get_public_functions(jobs))
