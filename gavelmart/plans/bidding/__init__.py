"""Bid processing: the site clock, bid validation rules, and applying accepted bids."""
