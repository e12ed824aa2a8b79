import datetime as dt
import math


def norm(value):
    """A hashable, order-insensitive form of a result value for multiset comparison."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)
