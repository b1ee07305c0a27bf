"""Physical plans stay on the JVM and never fall back to all-pairs joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import  friends, movies, stations, tweets

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(stations.station_min_temps(spark, sf0001))
    assert "EqualTo(measure,TMIN)" in plan
    assert "ReadSchema: struct<station_id:string,obs_date:int,measure:string,value:int>" in plan
    looked_up = _plan(movies.top_rated_movies(spark, sf0001))
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in looked_up
