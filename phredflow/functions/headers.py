"""Fields of an Illumina-style read header: @instrument:run:flowcell:lane:tile:x:y extra."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_INT = r"^-?[0-9]+$"


def _as_int(field: Column) -> Column:
    return F.when(field.rlike(_PLAIN_INT), field.try_cast("int"))


def header_fields(read_id: Column) -> dict[str, Column]:
    """instrument, run, flowcell, lane from the header before the first space.

    All four are null unless the header starts with '@' and has exactly seven
    colon-separated fields; run and lane are null when not plain integers.
    """
    header = F.substring_index(read_id, " ", 1)
    fields = F.split(F.substr(header, F.lit(2)), ":", -1)
    ok = header.startswith("@") & (F.size(fields) == 7)
    return {
        "instrument": F.when(ok, F.get(fields, 0)),
        "run": F.when(ok, _as_int(F.get(fields, 1))),
        "flowcell": F.when(ok, F.get(fields, 2)),
        "lane": F.when(ok, _as_int(F.get(fields, 3))),
    }


def sample_fields(read_id: Column) -> dict[str, Column]:
    """flowcell and barcode, which name a read's sample; both null unless the header has both.

    White space around the header and a missing '@' do not matter.
    """
    header = F.regexp_replace(F.btrim(read_id, F.lit(" \t\r")), "^@", "")
    flowcell, code = header_fields(F.concat(F.lit("@"), header))["flowcell"], barcode(header)
    known = flowcell.isNotNull() & code.isNotNull()
    return {"flowcell": F.when(known, flowcell), "barcode": F.when(known, code)}


def barcode(read_id: Column) -> Column:
    """Text after the last ':' of the part after the first space; null if absent."""
    space = F.instr(read_id, " ")
    rest = F.substr(read_id, space + 1)
    return F.when((space > 0) & (F.instr(rest, ":") > 0), F.substring_index(rest, ":", -1))
