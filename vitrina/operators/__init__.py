"""DataFrame operators, one module per subject area.

retail     receipt-line enrichment and the category, receipt, promo and margin reports
pareto     running shares and ABC classification (subcategory and product level)
dashboard  store, period, payment, price-band, liquidity and profitability views
loyalty    bonus ledger, card balances, RFM and k-means segments, membership comparisons
attempts   grader attempt validation, flattening, daily report and audit
till       till-file gating, header-bound parsing, typed checks and POS reports
reconcile  e-document register clean-up and pharmacy invoice reconciliation
lms        course-platform key checks, outline, step content and grading
quality    generic key and reference checks
joins      joins that stay balanced when one key holds a large share of rows
periods    calendars with empty periods filled
shaping    projection, positions, shares, stacking and required-field helpers
"""
