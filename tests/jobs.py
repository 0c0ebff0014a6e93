"""Job lookup by name for the tests."""

from haulpath.plans import freight_jobs, shipment_jobs


def job(name: str):
    for module in (shipment_jobs, freight_jobs):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
