"""Audits and estimates over file listings, the object store inventory and delivery logs."""
