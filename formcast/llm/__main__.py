"""Command-line interface: `python -m formcast.llm QUERY --data FOLDER [--to FOLDER]`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from formcast.llm.queries import QUERIES
from formcast.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="formcast.llm", description="Run a corpus operator over a data folder."
    )
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--to",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    options = parser.parse_args(argv)
    result = QUERIES[options.query](get_session(), options.data)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show()


if __name__ == "__main__":
    main()
