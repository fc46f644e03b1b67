"""Births and maternal deaths in clinics, before and after a hygiene rule."""
