"""Record linkage without shared identifiers. Candidates are always generated by an equi-join on a blocking key."""
