"""The list of jobs that can be run by name, and how they get their secrets."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from jointstats.functions.hidden import get_secret_from_env

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}

# The parameters that hold secrets, and how each is read from the text of an environment variable.
SECRETS = {"salt": str, "new_salt": str, "retired_salts": str.splitlines, "key": str}


def job(function: Job) -> Job:
    """Offer a function of `(spark, data_dir, **options)` on the command line, under its name.

    A required secret that the caller leaves out is taken from the environment. There is no default:
    if it is not there either, the job fails before it reads or writes anything.
    """
    parameters = inspect.signature(function).parameters.values()
    required = [
        one.name
        for one in parameters
        if one.name in SECRETS and one.default is one.empty
    ]

    @functools.wraps(function)
    def with_secrets(*arguments: Any, **options: Any) -> DataFrame:
        missing = [name for name in required if name not in options]
        secrets = {name: SECRETS[name](get_secret_from_env(name)) for name in missing}
        return function(*arguments, **options, **secrets)

    JOBS[function.__name__] = with_secrets
    return with_secrets
