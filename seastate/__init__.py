"""Spark jobs for the SD-card logs of a wave-buoy fleet.

Raw card files arrive as line tables (one row per text line).  The package
decodes them by firmware version, repairs device clocks, corrects the
on-board filter's phase, and derives wave spectra, directional moments and
bulk sea-state parameters, all as DataFrame -> DataFrame operators.
``seastate.plans.fleet.Fleet`` wires them for one fleet; ``seastate.plans.jobs``
holds one job per product or report.
"""
