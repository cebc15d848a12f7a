"""Analytics operators implemented as DataFrame transformations.

An event log requires the columns ``user_id``, ``event_type`` and ``timestamp`` (timezone-naive UTC). ``price``,
``quantity``, ``revenue`` and any other columns are optional. The analyses expect a cleaned event log.
"""
