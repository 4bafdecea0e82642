"""DataFrame transformations.

Most expect *prepared* trips, produced from raw trips by ``cleaning.prepare_trips`` or its stricter variants.
"""
