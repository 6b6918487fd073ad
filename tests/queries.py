"""Look up a query's job function by name across the job modules."""

from metroscope.plans import companies, housing, incremental, markets, panel, prices, scoring, summaries, validation
from metroscope.streaming import business_status, company_intake, hpi_latest

MODULES = [scoring, prices, housing, companies, summaries, panel, markets, validation, incremental,
           business_status, hpi_latest, company_intake]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
