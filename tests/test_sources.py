"""Sources: loose page files with a manifest, seed file lines, capture validation writes."""

import datetime as dt
import os
from outletlens.sources import seed_csv


def test_seed_lines_parse_and_quarantine(spark):
    # Made-up seed file lines, including malformed ones.
    lines = spark.createDataFrame([
        (1, "name_of_city,state_name,Value\r"), (2, 'Agra ,UTTAR TESH,"Agra , UTTAR TESH"\r'),
        (3, 'Goa Town ,GOA ,"Goa Town , GOA "'), (4, "Only,two"), (5, 'A,"B,C'),
        (6, '"Quoted ""x""","S","V"'),
    ], "line_no long, line string")
    parsed = [tuple(r) for r in seed_csv.read_seed_csv(lines).orderBy("pos").collect()]
    assert parsed == [(2, "Agra ", "UTTAR TESH", "Agra , UTTAR TESH"), (3, "Goa Town ", "GOA ", "Goa Town , GOA "),
                      (6, 'Quoted "x"', "S", "V")]
    bad = {r.line_no: r.reason for r in seed_csv.quarantined_seed_lines(lines).collect()}
    assert bad == {4: "field_count", 5: "unclosed_quote"}


def test_seed_file_lines_round_trip(spark, tmp_path):
    # a made-up seed file with CRLF line ends, a malformed line and a final line end
    text = ('name_of_city,state_name,Value\r\nAgra ,UTTAR TESH,"Agra , UTTAR TESH"\r\n'
            'Only,two\r\nGoa Town ,GOA ,"Goa Town , GOA "\r\n')
    path = tmp_path / "cities.csv"
    path.write_bytes(text.encode("utf-8"))
    lines = seed_csv.seed_file_lines(spark, str(path))
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        (1, "name_of_city,state_name,Value\r"), (2, 'Agra ,UTTAR TESH,"Agra , UTTAR TESH"\r'),
        (3, "Only,two\r"), (4, 'Goa Town ,GOA ,"Goa Town , GOA "\r')]
    seeds = [tuple(r) for r in seed_csv.read_seed_csv(lines).orderBy("pos").collect()]
    assert seeds == [(2, "Agra ", "UTTAR TESH", "Agra , UTTAR TESH"), (4, "Goa Town ", "GOA ", "Goa Town , GOA ")]
