"""Rebuilding one buoy's products leaves the other buoys' files untouched."""

import hashlib
import os
import tempfile

from seastate.plans import jobs, products
from seastate.plans.fleet import Fleet


def digest_tree(root, skip_device):
    out = {}
    for d, _, files in os.walk(root):
        if f"device_id={skip_device}" in d:
            continue
        for f in files:
            p = os.path.join(d, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, root)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_reprocess_touches_only_the_chosen_device(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/products"
    products.write_by_version(products.version_products(Fleet(spark, root)), out)
    device = 1000000000
    before = digest_tree(out, device)
    counts = jobs.reprocess_device(spark, root, device_id=device, out=out).collect()
    after = digest_tree(out, device)
    assert before == after and before
    full = products.count_by_version(spark, out).collect()
    assert sorted(tuple(r) for r in counts) == sorted(tuple(r) for r in full if r["device_id"] == device)
    assert all(r["device_id"] == device for r in counts) and counts
