"""SQL fragments for the reference SQL kept beside each job.

The reference SQL states what a job returns in plain SQL over the same
tables (registered as views under their table names). The tests run it on an
independent engine and compare the results with the Spark job.
"""


def bk(col: str) -> str:
    """Base key of ``col`` in SQL (see ``waybill.functions.keys.base_key``)."""
    return ("upper(trim(regexp_replace(regexp_replace(translate(replace("
            f"{col}, chr(65279), ''), chr(160) || '_', ' -'), ' *- *', '-', 'g'), ' {{2,}}', ' ', 'g')))")


def dk(col: str) -> str:
    """Driver key of ``col`` in SQL."""
    return f"nullif(upper(trim(split_part({col}, '|', 1))), '')"


def on_time(col: str = "on_time_flag") -> str:
    return f"coalesce(upper({col}) = 'Y', false)"


def kept_shift(col: str = "shift") -> str:
    """True for rows kept for on-time measurement (not the excluded shift)."""
    return f"coalesce(upper(trim({col})) <> '0RIT', true)"


def is_child(col: str = "shipment_id") -> str:
    return f"coalesce(regexp_matches(trim({col}), '^[0-9]{{6,}}-[0-9]{{3}}$'), false)"


def coordinators() -> str:
    """One row per base key with its smallest non-null coordinator."""
    return f"(SELECT {bk('base_name')} AS base_key, min(coordinator) AS coordinator FROM base_registry GROUP BY 1)"


def holidays_2024() -> str:
    """Holidays of the full profile that fall in the first half of 2024."""
    return ("(DATE '2024-01-01', DATE '2024-02-12', DATE '2024-02-13', DATE '2024-03-29', "
            "DATE '2024-04-21', DATE '2024-05-01', DATE '2024-05-30')")


def elapsed(ts: str, as_of: str = "TIMESTAMP '2024-07-01 00:00:00'") -> str:
    """Whole 24-hour periods from ``ts`` to ``as_of``, 0 when null."""
    return f"coalesce(CAST(trunc((epoch({as_of}) - epoch({ts})) / 86400) AS INTEGER), 0)"
