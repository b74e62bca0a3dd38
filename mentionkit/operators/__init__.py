"""Reusable DataFrame operators: containment join, bounded broadcast, calendars,
conditional pivots, table reconciliation and iterative graph algorithms."""
