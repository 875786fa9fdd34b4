"""``python -m sensorloom.llm query <name> --data-dir <tables>`` runs one corpus operator on a whole table."""

from sensorloom import cli
from sensorloom.llm import queries

if __name__ == "__main__":
    cli.main(offered={"query": cli.collect_queries(queries)})
