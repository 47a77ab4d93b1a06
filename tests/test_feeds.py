"""Delivered rain files, made up for the test, into one typed table."""

import datetime
from pampaclima.sources import feeds

FILES = {
    "comma": ["﻿Fecha, Precipitacion ,Latitud,Longitud,DPTO,LOC", "2020-01-01,1.5,-30.5,-60.25, A ,B", "2020-02-01,-9999,-30.5,-60.25,A",
              "", "15/03/2020,2,-30.5,-60.25,A,B", "2020-04-30,1e3,-30.5,-60.25,A,B,extra", "2020-04-30,1e3,-30.5,-60.25,A,B"],
    "rate": ["DPTO;LOC;Latitud;Longitud;Fecha;PRECTOTCORR", "A;;-30,5;-602.500.00;02/28/2020;2,5", "A;B;;;01/31/2020;-999", "A;B;1;2;1/2/2020;1"],
    "grid": ["Fecha\tPrecipitacion_mm_mes\tprecip_mm_dia\tLatitud_solicitada\tLongitud_solicitada\tLatitud_grilla\tLongitud_grilla",
             "202001\t\t3\t-1\t-2\t-3\t-4", "202001\t\t3\t-1\t-2\t-3\t-4"],
    "notes": ["nothing here", "a,b"],
}


def test_a_tie_takes_the_earliest_format(spark):
    rows = spark.createDataFrame([("a", "1/2/2020"), ("a", None), ("b", "2020-01-01"), ("b", "1/2/2020")], "file string, date string")
    got = {(r["file"], r["date"]): r["fecha"] for r in feeds.with_dates(rows).collect()}
    assert got["a", "1/2/2020"] == datetime.date(2020, 2, 1)
    assert (got["b", "2020-01-01"], got["b", "1/2/2020"]) == (datetime.date(2020, 1, 1), None)
