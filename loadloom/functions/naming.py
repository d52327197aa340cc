"""Names derived from paths and object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)

from loadloom.functions.clock import format_minute


def base_name(path: Column) -> Column:
    """Return the component after the last ``/`` or ``\\``. Model paths come from both Windows and POSIX machines."""
    return substring_index(substring_index(path, "/", -1), "\\", -1)


def strip_extension(name: Column) -> Column:
    """Remove the last extension from a file name. A leading or trailing dot does not start an extension."""
    return regexp_replace(name, r"(?s)(?<=.)\.[^.]+\z", "")


def model_name_from_path(model_path: Column) -> Column:
    """Extract the model name from its path."""
    return strip_extension(base_name(model_path))


def result_key(object_key: Column, event_time: Column) -> Column:
    """Build the object key for an upload's predictions from its key and event time."""
    stem = strip_extension(substring_index(object_key, "/", -1))
    return concat(
        lit("predictions/"),
        format_minute(event_time),
        lit("_"),
        stem,
        lit("_pred.parquet"),
    )


def safe_dir_name(key: Column) -> Column:
    """Build a short directory name that is unique per key and valid on any file system."""
    slug = translate(url_encode(substring_index(key, "/", -1)), "%+*._", "-----")
    return concat(substring(slug, 1, 60), lit("-"), md5(key))


def decode_uri(text: Column) -> Column:
    """Decode a percent-encoded URI path, treating ``+`` as a literal character."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def relative_path_from_uri(uri: Column, depth: int) -> Column:
    """Return the decoded path of a file URI without its first ``depth`` directories."""
    n_slashes = when(uri.contains("://"), 3).otherwise(1) + depth
    prefix = call_function("substring_index", uri, lit("/"), n_slashes)
    return decode_uri(substr(uri, length(prefix) + 2))
