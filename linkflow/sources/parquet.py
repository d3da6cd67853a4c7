"""Writer options for Parquet tables whose rows may hold whole documents."""

# Parquet schedules its next page size check based on the rows written so far. After many tiny rows it would
# defer the check for thousands more, and a run of large rows could then exhaust executor memory.
WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "100",
}

# A large dictionary page stores a frequent body once per row group instead of once per response. If the dictionary
# overflows, Zstandard still compresses duplicates within a page, which Snappy's small window would miss.
RESPONSE_WRITE_OPTIONS = {
    **WRITE_OPTIONS,
    "parquet.dictionary.page.size": str(16 * 1024 * 1024),
    "compression": "zstd",
}
