"""Command-line interface for running the jobs from a scheduler or a terminal.

A command exits with 0 on success and with ``EXIT_DATA_ERROR`` if its input fails validation, in
which case a retry will not help until the input changes. Any other failure is safe to retry.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from changeweir.cli import batch, streams, upkeep
from changeweir.errors import DataValidationError
from changeweir.plans.sizing import MIB
from changeweir.session import create_job_session

log = logging.getLogger("changeweir")

# EX_DATAERR from sysexits.h.
EXIT_DATA_ERROR = 65


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changeweir", description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input-gib",
        type=float,
        help="expected input volume, from which shuffles are sized",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, streams, upkeep):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    input_bytes = None if args.input_gib is None else int(args.input_gib * 1024 * MIB)
    try:
        args.run(create_job_session(f"changeweir {args.command}", input_bytes), args)
    except DataValidationError as exc:
        log.error("%s", exc)
        return EXIT_DATA_ERROR
    return 0
