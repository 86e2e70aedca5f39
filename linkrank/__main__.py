"""Command line for the three batch programs and the whole ranking run.

Submit with ``spark-submit -m linkrank`` style launchers or run as
``python -m linkrank <command> ...``; the Spark session comes from the launcher's
configuration (set ``spark.checkpoint.dir`` to a shared folder).

    link-graph INPUT COUNT_DIR GRAPH_DIR   count pages, save the seeded state
    rank GRAPH_DIR RANK_DIR [--iterations 10]
                                           rank saved state, save the new state
    sort STATE_DIR OUT_DIR [--top K]       save the ordered title<TAB>rank file
    run INPUT OUT_DIR [--iterations 10] [--top 100]
                                           all of it, from corpus text to ranking

INPUT is one or more text files or folders (comma separated), one page per line.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrank.operators.order import sort_ranking, top_pages
from linkrank.plans.jobs import run_link_graph_job, run_rank_job
from linkrank.plans.rank import rank_corpus
from linkrank.sources.corpus import read_text_lines
from linkrank.sources.ranking import write_ranking
from linkrank.sources.state import read_graph


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkrank", description="Wiki link ranking on Spark")
    commands = parser.add_subparsers(dest="command", required=True)
    graph = commands.add_parser("link-graph", help="count pages and save the seeded state")
    graph.add_argument("input")
    graph.add_argument("count_dir")
    graph.add_argument("graph_dir")
    rank = commands.add_parser("rank", help="rank saved state for a number of rounds")
    rank.add_argument("graph_dir")
    rank.add_argument("rank_dir")
    rank.add_argument("--iterations", type=int, default=10)
    sort = commands.add_parser("sort", help="save saved state as an ordered ranking")
    sort.add_argument("state_dir")
    sort.add_argument("out_dir")
    sort.add_argument("--top", type=int, default=None)
    run = commands.add_parser("run", help="corpus text to ranking in one go")
    run.add_argument("input")
    run.add_argument("out_dir")
    run.add_argument("--iterations", type=int, default=10)
    run.add_argument("--top", type=int, default=100)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkrank-{args.command}").getOrCreate()
    if args.command == "link-graph":
        run_link_graph_job(read_text_lines(spark, args.input), args.count_dir, args.graph_dir)
    elif args.command == "rank":
        run_rank_job(read_graph(spark, args.graph_dir), args.rank_dir, iterations=args.iterations)
    elif args.command == "sort":
        state = read_graph(spark, args.state_dir)
        ordered = sort_ranking(state) if args.top is None else top_pages(state, args.top)
        write_ranking(ordered, args.out_dir)
    elif args.command == "run":
        rank_corpus(
            read_text_lines(spark, args.input), args.out_dir, iterations=args.iterations, k=args.top
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
