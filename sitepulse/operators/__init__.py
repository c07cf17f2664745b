"""Metric operators over window events of enabled sites.

Heavy work is keyed by (dataset, ...) and by user, never by registry entry:
two enabled entries naming one dataset share its computation, and entries are
attached to the small result at the end through a size-checked broadcast.
"""

from sitepulse.operators.scan import EventWindow

__all__ = ["EventWindow"]
