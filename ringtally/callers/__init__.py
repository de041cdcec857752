"""Customer behaviour across calls: repeat calls, recovery, episodes, dial attempts and audiences.

Customers are identified by the digits of their phone number. This key can be heavily skewed, as
one switchboard may account for a large share of all calls, so nothing here sorts or collects all
of a number's calls in a single task.
"""
