"""SQL fragments for the reference SQL of the jobs (DuckDB dialect)."""

# Text with a character that is not Java white space: everything except tab, LF,
# VT, FF, CR, U+001C..U+001F, U+0020, U+1680, U+2000..U+2006, U+2008..U+200A,
# U+2028, U+2029, U+205F and U+3000.
NONBLANK_RE = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def has_text(col: str) -> str:
    return f"({col} IS NOT NULL AND regexp_matches({col}, '{NONBLANK_RE}'))"


def event_ts(col: str = "event_time") -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S UTC') END)"
    )


def top_level(col: str = "category_code") -> str:
    return f"split_part({col}, '.', 1)"


def long_exact(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def cell_count(col: str) -> str:
    return long_exact(f"trim({col}, ' ')")


def csv_fields(line: str = "line") -> str:
    """The fields of a CSV line after unquoting: commas inside quotes are masked
    with U+0001 before the split and restored after it."""
    masked = (
        f"array_to_string(list_transform(string_split(regexp_replace({line}, '\\r$', ''), '\"'), "
        f"lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '\"')"
    )
    return (
        f"list_transform(string_split({masked}, ','), lambda f: replace("
        f"CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        f"THEN replace(f[2:-2], '\"\"', '\"') ELSE f END, chr(1), ','))"
    )


def decimal_number(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({col} AS DOUBLE) END)"
    )


def data_lines(line: str = "line") -> str:
    """Condition for a data line of an export file: not the header and not blank."""
    return f"(line_no > 1 AND regexp_replace({line}, '\\r$', '') <> '')"
