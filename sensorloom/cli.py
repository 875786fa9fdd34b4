"""Command-line interface. Each command's options are generated from the signature of the function it runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from sensorloom.plans.demand import epochs, forecasting, from_files, monitoring
from sensorloom.plans.demand import etl as demand_etl
from sensorloom.plans.demand import live as demand_live
from sensorloom.plans.demand import queries as demand_queries
from sensorloom.plans.demand import retraining as demand_retraining
from sensorloom.plans.drives import etl as drive_etl
from sensorloom.plans.drives import life_model
from sensorloom.plans.drives import live as drive_live
from sensorloom.plans.drives import queries as drive_queries
from sensorloom.plans.drives import retraining as drive_retraining
from sensorloom.plans.motion import activity_model, labels
from sensorloom.plans.motion import etl as motion_etl
from sensorloom.plans.motion import live as motion_live
from sensorloom.plans.motion import queries as motion_queries
from sensorloom.plans.motion import retraining as motion_retraining
from sensorloom.plans.places import landmarks, stations, weather
from sensorloom.plans.places import queries as place_queries
from sensorloom.plans.records import archiving, routing
from sensorloom.plans.records import queries as record_queries
from sensorloom.plans.trips import files, live_counts
from sensorloom.plans.trips import queries as trip_queries
from sensorloom.session import start_session
from sensorloom.streaming import subscribers
from sensorloom.streaming.feeds import Feed

# Jobs take explicit input and output locations.
JOBS = (
    stations.build_station_master,
    landmarks.build_landmark_counts,
    weather.read_weather_exports,
    files.check_trip_headers,
    files.conform_trip_files,
    live_counts.count_trips_live,
    live_counts.publish_closed_hours,
    demand_etl.build_demand_table,
    from_files.build_demand_table_from_files,
    demand_etl.load_demand_catalog,
    demand_etl.build_demand_features,
    forecasting.train_forecaster,
    forecasting.forecast_next_day,
    epochs.train_with_early_stopping,
    epochs.train_recurrent_forecaster,
    demand_live.enrich_demand_stream,
    demand_live.buffer_demand_stream,
    demand_live.forecast_demand_stream,
    demand_live.push_demand_forecasts,
    demand_live.list_landed_demand,
    demand_live.take_landed_demand,
    monitoring.monitor_forecasts,
    demand_retraining.update_demand_history,
    demand_retraining.refresh_demand_training_set,
    demand_retraining.retrain_forecaster,
    demand_retraining.retrain_recurrent_forecaster,
    drive_etl.load_life_table,
    drive_etl.build_report_union,
    life_model.evaluate_life_forest,
    life_model.train_life_model,
    life_model.rank_fleet_by_risk,
    drive_live.land_drive_reports,
    drive_live.score_drive_stream,
    drive_live.push_drive_predictions,
    drive_live.maintain_life_labels,
    drive_retraining.refresh_drive_training_set,
    drive_retraining.retrain_life_model,
    drive_retraining.score_and_retrain,
    motion_etl.assemble_sensor_files,
    motion_etl.load_motion_catalog,
    labels.split_trials,
    labels.attach_labels_by_id,
    activity_model.train_activity_model,
    activity_model.train_recurrent_activity_model,
    activity_model.score_recordings,
    activity_model.score_with_weights,
    motion_live.land_motion_readings,
    motion_live.window_motion_stream,
    motion_live.score_motion_stream,
    motion_live.push_activity_predictions,
    motion_retraining.refresh_motion_training_set,
    motion_retraining.retrain_activity_model,
    motion_retraining.retrain_recurrent_activity_model,
    routing.route_dead_letters,
    routing.shard_by_device,
    archiving.take_delivered_records,
    subscribers.maintain_registry,
)


def collect_queries(*modules: ModuleType) -> tuple[Callable, ...]:
    """Return the public functions defined in the given modules that take a ``data_dir`` parameter."""
    return tuple(
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and "data_dir" in function.__annotations__
    )


# Queries need only a directory of Parquet tables and write intermediate data to scratch space.
QUERIES = collect_queries(
    place_queries,
    trip_queries,
    demand_queries,
    drive_queries,
    motion_queries,
    record_queries,
)
COMMANDS = {"job": JOBS, "query": QUERIES}


def build_parser(
    offered: Mapping[str, Sequence[Callable]] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build the argument parser for ``job <name> ...`` and ``query <name> ...``."""
    parser = argparse.ArgumentParser(
        "sensorloom", description="Run a job or a query on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result there as Parquet instead",
    )
    group_parsers = parser.add_subparsers(required=True)
    for group, functions in offered.items():
        commands = group_parsers.add_parser(group).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            description = inspect.getdoc(function)
            summary = description.splitlines()[0].replace("%", "%%")
            command = commands.add_parser(
                _to_kebab_case(function.__name__), help=summary, description=description
            )
            command.set_defaults(function=function)
            _add_options(command, function)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        # Unwrap optional types: parse ``T | None`` as ``T``.
        param_type, *_ = get_args(type_hints[name]) or [type_hints[name]]
        option = f"--{_to_kebab_case(name)}"
        converter = datetime.fromisoformat if param_type is datetime else param_type
        if param_type is SparkSession:
            continue
        if param_type is Feed:
            _add_options(command, Feed)
        elif param_type is bool:
            command.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            command.add_argument(option, type=converter, required=True)
        else:
            command.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _call_with_options(function: Callable, options: Mapping[str, Any]) -> Any:
    type_hints = get_type_hints(function)
    parameters = inspect.signature(function).parameters
    return function(
        *(
            (
                _call_with_options(Feed, options)
                if type_hints[name] is Feed
                else options[name]
            )
            for name in parameters
        )
    )


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Sequence[Callable]] = COMMANDS,
) -> None:
    """Run a job or query and print or save its result."""
    options = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session(f"sensorloom {options.function.__name__}", options.master)
    result = _call_with_options(options.function, {**vars(options), "spark": spark})
    if not isinstance(result, DataFrame):
        print(result)
    elif options.save:
        result.write.parquet(options.save)
    elif options.show:
        result.show(options.show)
