"""SQL expressions for calendar fields and localised month and weekday names.

Fields are derived from Unix seconds, so they are in UTC regardless of the session time zone.
"""

from datetime import datetime

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

UNKNOWN_NAME = "N/A"

# Full month names per locale, starting with January.
MONTH_NAMES = {
    "en": (
        "January February March April May June July August September October November December"
    ).split(),
    "ru": "Январь Февраль Март Апрель Май Июнь Июль Август Сентябрь Октябрь Ноябрь Декабрь".split(),
}

# Full weekday names per locale, starting with Sunday.
DAY_NAMES = {
    "en": "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split(),
    "ru": "Воскресенье Понедельник Вторник Среда Четверг Пятница Суббота".split(),
}


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal. Naive datetimes are ambiguous and raise ``ValueError``."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return f"TIMESTAMP '{dt.isoformat()}'"


def utc_date(timestamp: str = "ts") -> str:
    """Return an expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_midnight(date: str) -> str:
    """Return an expression for midnight UTC at the start of a date."""
    return f"timestamp_seconds(bigint(unix_date({date})) * {SECONDS_PER_DAY})"


def second_of_day(timestamp: str = "ts") -> str:
    """Return an expression for the whole seconds elapsed since midnight UTC."""
    return f"pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY})"


def period_start(timestamp: str, seconds: int) -> str:
    """Return an expression that floors a timestamp to the start of its fixed-length UTC period."""
    epoch = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({epoch} - pmod({epoch}, {seconds}))"


def calendar_fields(timestamp: str = "ts") -> dict[str, str]:
    """Return expressions for year, month, day, hour and weekday (1 = Sunday, 7 = Saturday)."""
    date = utc_date(timestamp)
    return {
        "year": f"year({date})",
        "month": f"month({date})",
        "day": f"day({date})",
        "hour": f"int({second_of_day(timestamp)} DIV {SECONDS_PER_HOUR})",
        "day_of_week": f"dayofweek({date})",
    }


def month_name(month: str, locale: str = "en") -> str:
    """Return an expression that maps a month number to its name, or ``N/A`` if invalid."""
    return _name_lookup_expr(month, MONTH_NAMES[locale])


def day_name(day_of_week: str, locale: str = "en") -> str:
    """Return an expression that maps a weekday number to its name, or ``N/A`` if invalid."""
    return _name_lookup_expr(day_of_week, DAY_NAMES[locale])


def _name_lookup_expr(index_expr: str, names: list[str]) -> str:
    branches = " ".join(
        f"WHEN {index} THEN '{name}'" for index, name in enumerate(names, start=1)
    )
    return f"CASE {index_expr} {branches} ELSE '{UNKNOWN_NAME}' END"
