"""Look up a job function of (spark, data_dir) by its name."""

from shelfwise.plans import catalog, changes, export, learned, quality, reviews

MODULES = (quality, catalog, reviews, changes, export, learned,)


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)
