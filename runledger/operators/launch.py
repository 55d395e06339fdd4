"""Resolve and validate the effective launch settings of each run."""

from pyspark.sql import DataFrame

from runledger.functions.sql import top_row_per_key, literal, literals
from runledger.operators.requests import build_job_payloads

DRIVER_MEMORY = "spark.driver.memory"
EXECUTOR_MEMORY = "spark.executor.memory"
EXECUTOR_CORES = "spark.executor.cores"
EXECUTOR_INSTANCES = "spark.executor.instances"

# Base settings for every launch, mapped to their source columns.
BASE_SETTINGS = {
    DRIVER_MEMORY: "driver_memory",
    EXECUTOR_MEMORY: "executor_memory",
    EXECUTOR_CORES: "executor_cores",
}
LAUNCH_COLUMNS = ("jar_path", "main_class", "master", "deploy_mode")

_COUNT_PATTERN = r"\A(?=0*[1-9])([0-9]{1,9})"
_FULL_COUNT_PATTERN = literal(rf"{_COUNT_PATTERN}\z")
_MEMORY_SIZE_PATTERN = literal(rf"{_COUNT_PATTERN}([kmgtKMGT])[bB]?\z")

# All config keys set for a run's launch.
_OTHER_CONF_KEYS = "coalesce(map_keys(other_conf), array())"
CONF_KEYS = f"array_union(array({literals(BASE_SETTINGS)}), {_OTHER_CONF_KEYS})"


def effective_setting(key: str) -> str:
    """Resolve a key expression to its value. ``other_conf`` entries take precedence, even if null."""
    base_cases = " ".join(
        f"WHEN {key} = '{name}' THEN {column}" for name, column in BASE_SETTINGS.items()
    )
    return f"CASE WHEN map_contains_key(other_conf, {key}) THEN other_conf[{key}] {base_cases} END"


def parse_count(value: str) -> str:
    """Parse a positive integer of up to nine digits. Invalid input yields null."""
    return f"try_cast(regexp_extract({value}, {_FULL_COUNT_PATTERN}, 1) AS BIGINT)"


def parse_memory_gib(value: str) -> str:
    """Convert a memory size such as ``2g`` or ``2048MB`` to GiB. Invalid input yields null."""
    amount = f"try_cast(regexp_extract({value}, {_MEMORY_SIZE_PATTERN}, 1) AS DOUBLE)"
    unit = f"instr('kmgt', lower(regexp_extract({value}, {_MEMORY_SIZE_PATTERN}, 2)))"
    return f"({amount} * power(1024, {unit} - 3))"


def resolve_effective_conf(launch_params: DataFrame) -> DataFrame:
    """Return one row per run and setting, with ``origin`` ``base``, ``override`` or ``extra``."""
    origin = f"""CASE WHEN conf_key NOT IN ({literals(BASE_SETTINGS)}) THEN 'extra'
                      WHEN map_contains_key(other_conf, conf_key) THEN 'override'
                      ELSE 'base' END"""
    return launch_params.selectExpr(
        "*", f"explode({CONF_KEYS}) AS conf_key"
    ).selectExpr(
        "run_id",
        "conf_key",
        f"{effective_setting('conf_key')} AS conf_value",
        f"{origin} AS origin",
    )


def find_launch_violations(launch_params: DataFrame) -> DataFrame:
    """Return all violations in each run's launch columns and effective settings.

    A value can be ``missing`` (null or empty) or a ``bad_value`` (a deploy mode, count or memory
    size that Spark would reject). An extra setting without the ``spark.`` prefix is a ``bad_key``.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in LAUNCH_COLUMNS)
    unpivot_expr = (
        f"stack({len(LAUNCH_COLUMNS)}, {stack_args}) AS (setting, setting_value)"
    )
    column_settings = launch_params.selectExpr(
        "run_id", unpivot_expr, "true AS is_column"
    )
    conf_settings = resolve_effective_conf(launch_params).selectExpr(
        "run_id", "conf_key", "conf_value", "false"
    )
    value_check = f"""CASE
        WHEN coalesce(setting_value, '') = '' THEN 'missing'
        WHEN is_column AND setting = 'deploy_mode' AND setting_value NOT IN ('client', 'cluster')
          OR setting IN ({literals([EXECUTOR_CORES, EXECUTOR_INSTANCES])})
             AND setting_value NOT RLIKE {_FULL_COUNT_PATTERN}
          OR setting IN ({literals([DRIVER_MEMORY, EXECUTOR_MEMORY])})
             AND setting_value NOT RLIKE {_MEMORY_SIZE_PATTERN} THEN 'bad_value' END"""
    key_check = "if(is_column OR startswith(setting, 'spark.'), NULL, 'bad_key')"
    fault_expr = f"explode(array({value_check}, {key_check})) AS fault"
    check_results = column_settings.union(conf_settings).selectExpr(
        "run_id", "setting", fault_expr, "setting_value", "is_column"
    )
    # An extra setting may share a launch column's name. Deduplicate, preferring the column's row.
    violations = check_results.filter("fault IS NOT NULL")
    return top_row_per_key(
        violations, ["run_id", "setting", "fault"], ["is_column"]
    ).drop("is_column")


def build_launch_arguments(
    export_requests: DataFrame, launch_params: DataFrame
) -> DataFrame:
    """Build a scheduler's ``spark-submit`` arguments as ``(run_id, position, argument)`` rows.

    Only accepted requests with valid settings can be launched. Effective settings are sorted by
    key. The payload comes last and contains the request's password, if any.
    """
    to_conf_args = (
        f"name -> array('--conf', concat(name, '=', {effective_setting('name')}))"
    )
    arguments = f"""concat(array('--master', master, '--deploy-mode', deploy_mode),
                           array('--name', app_name, '--class', main_class),
                           flatten(transform(sort_array({CONF_KEYS}), {to_conf_args})),
                           array(jar_path, payload))"""
    valid_params = launch_params.join(
        find_launch_violations(launch_params), "run_id", "anti"
    )
    launches = build_job_payloads(export_requests).join(
        valid_params.hint("merge"), "run_id"
    )
    return launches.selectExpr(
        "run_id", f"posexplode({arguments}) AS (position, argument)"
    )
